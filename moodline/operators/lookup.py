"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from moodline.session import broadcast_limit
from moodline.sources.scratch import materialize

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SALT = 250_000
# Once this many of the most frequent keys are salted, no other key holds more than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 100_000


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType | BinaryType):
        size = F.octet_length(value)
    elif isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        size = F.array_size(value) * (
            4 if isinstance(dtype.elementType, FloatType) else 8
        )
    elif isinstance(dtype, ArrayType):
        size = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, StructType):
        numeric_fields = [
            field for field in dtype if isinstance(field.dataType, NumericType)
        ]
        other_sizes = (
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in dtype
            if field not in numeric_fields
        )
        size = sum(other_sizes, F.lit(8 * len(numeric_fields)))
    else:
        return F.lit(8)
    return F.coalesce(size, F.lit(0)) + 16


def fits_broadcast(df: DataFrame) -> bool:
    """Scan the DataFrame and return whether its estimated size is within the broadcast threshold."""
    size = df.agg(
        F.sum(_estimate_value_bytes(F.struct(*df.columns), df.schema))
    ).first()[0]
    return (size or 0) <= broadcast_limit(df.sparkSession)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    checkpoint: bool = True,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending all rows of a hot key to one task.

    Uses a broadcast join if the lookup table is small enough, and a salted join otherwise.
    The lookup table is read twice, so disable ``checkpoint`` only if it comes directly from files or a cache.
    """
    keys = list(keys)
    if checkpoint:
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a shuffle join that salts hot keys and replicates their lookup rows for every salt.

    Keys are counted by hash, so the broadcast hot-key list takes 16 bytes per key. The salt is
    derived from the partition ID, so large numbers of duplicate rows are spread out too.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(f"the keys {keys} must have the same types on both sides")
    key_hash = F.xxhash64(*keys)
    salt_counts = df.groupBy(key_hash.alias("_hot")).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys = F.broadcast(
        materialize(
            salt_counts.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(MAX_HOT_KEYS)
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(hot_keys, key_hash == F.col("_hot"), "left")
            .withColumn("_salt", salt)
            .drop("_hot", "_salts")
        )

    replicated = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).hint("merge")
    return (
        add_salt(df, F.spark_partition_id() % num_salts)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def map_elements(
    df: DataFrame,
    input_col: str,
    output_col: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a DataFrame transformation, such as a join, to the elements of an array column.

    ``transform`` receives one row per ``element`` and returns the rows to keep, each with a
    ``value``. The values are collected into the array column ``output_col``, in element order. Rows need
    no key, and arrays are deduplicated first, so each distinct array is transformed only once.
    """
    keyed = df.withColumn(
        "_digest", F.unhex(F.sha2(F.to_json(F.struct(input_col)), 256))
    )
    distinct_arrays = keyed.select("_digest", input_col).distinct()
    elements = distinct_arrays.select(
        "_digest", F.posexplode(input_col).alias("_place", "element")
    )
    ordered_values = F.sort_array(F.collect_list(F.struct("_place", "value")))["value"]
    mapped_arrays = (
        transform(elements).groupBy("_digest").agg(ordered_values.alias("_values"))
    )
    joined = lookup_join(keyed, mapped_arrays, ["_digest"], "left")
    return joined.withColumn(output_col, F.coalesce("_values", F.array())).drop(
        "_digest", "_values"
    )
