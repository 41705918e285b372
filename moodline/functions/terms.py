"""Feature hashing of a text's term frequencies into a fixed-width vector."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodline.functions.arrays import let, map_runs

NUM_FEATURES = 1 << 20


def hashed_terms(tokens: Column, width: int = NUM_FEATURES) -> Column:
    """Group token occurrences by hash bucket into ``array<struct<slot_no, tokens>>``, sorted by ``slot_no``.

    The bucket is the token's Murmur3 hash modulo ``width``, so no vocabulary has to be built or shared.
    """

    def assign_bucket(token: Column) -> Column:
        return F.struct(
            F.pmod(F.hash(token), F.lit(width)).alias("slot"), token.alias("token")
        )

    def group_by_bucket(pairs: Column, buckets: Column) -> Column:
        return map_runs(
            buckets,
            lambda start, length: F.struct(
                buckets[start].alias("slot_no"),
                F.slice(pairs, start + 1, length)["token"].alias("tokens"),
            ),
        )

    sorted_pairs = F.sort_array(F.transform(tokens, assign_bucket))
    return let(
        sorted_pairs,
        lambda pairs: let(
            pairs["slot"], lambda buckets: group_by_bucket(pairs, buckets)
        ),
    )


def sparse_vector(buckets: Column, width: int = NUM_FEATURES) -> Column:
    """Convert the output of ``hashed_terms`` to the Parquet representation of a sparse ``pyspark.ml`` vector."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(width).alias("size"),
        buckets["slot_no"].alias("indices"),
        F.transform(
            buckets, lambda bucket: F.size(bucket["tokens"]).cast("double")
        ).alias("values"),
    )
