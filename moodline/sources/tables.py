"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from moodline.sources.files import Location

BATCH_BYTES_PER_CORE = 512 << 20
MIN_BYTES_PER_TASK = 128 << 10

LOG_COLUMNS = "msg_offset bigint, arrived_at timestamp"
MESSAGE_SCHEMA = f"{LOG_COLUMNS}, topic string, payload string"

# The six columns of a labelled posts file, in file order.
LABELLED_COLUMNS = {
    "polarity": "int",
    "post_id": "bigint",
    "posted": "string",
    "search_term": "string",
    "screen_name": "string",
    "status": "string",
}
LABELLED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in LABELLED_COLUMNS.items()
)

SCHEMAS = {
    "posts": f"""{LOG_COLUMNS}, post_id bigint, author_id bigint, created_at timestamp, text string, lang string,
        author struct<screen_name string, lang string, followers_count int, profile_image_url string>,
        coordinates struct<coordinates array<double>>,
        place struct<bounding_box struct<coordinates array<array<array<double>>>>>""",
    "raw_posts": f"{LOG_COLUMNS}, payload string",
    "scored_lines": f"{LOG_COLUMNS}, payload string",
    "stat_messages": MESSAGE_SCHEMA,
    "feed_records": f"""{LOG_COLUMNS}, channel string, record_id string, screen_name string, text string,
        nlp_polarity int, nb_polarity int, dl_polarity int, latitude double, longitude double,
        image string, posted string""",
    "labelled_posts": f"{LABELLED_SCHEMA}, data_set string",
    "label_csv_lines": "line_id bigint, csv_line string",
    "review_files": "file_path string, body string",
    "chart_points": "point_id bigint, series_id bigint, x string, y string",
    "stop_words": "word string",
    "word_scores": "word string, score int",
    "word_vectors": "word string, vec array<float>",
    "tree_words": "word string, split_rank int, vec array<float>",
    "tree_units": "unit_no bigint, bias float, weights array<float>, pair_weights array<array<float>>",
    "tree_classes": "class_no bigint, bias float, weights array<float>",
    "lineitem": "l_quantity double, l_extendedprice double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
# Tables whose first column is not a unique key.
_KEYLESS_TABLES = ("labelled_posts", "stop_words", "lineitem")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, ``<name>.parquet``, which may be a single file or a directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a full table. Set ``spread`` to repartition it across all cores ahead of expensive per-row work."""
    return read_parquet(Location(spark, table_path(data_dir, name)), name, spread)


def read_parquet(source: Location, name: str, spread: bool = False) -> DataFrame:
    """Read a table from any location. Using the declared schema avoids a schema inference job."""
    df = source.spark.read.schema(SCHEMAS[name]).parquet(source.path)
    return _repartition_table(df, source, name) if spread else df


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    spread: bool = False,
    in_order: bool = False,
) -> DataFrame:
    """Read a table as a stream. A large backlog is split into bounded batches, so a restart loses little work.

    Files are not guaranteed to be in offset order. An ``OrderedJob`` therefore sets ``in_order``,
    which lifts the size limit: it receives all available files and splits them into bounded offset ranges itself.
    """
    source = Location(spark, table_path(data_dir, name))
    batch_bytes = (
        None
        if in_order
        else spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
    )
    df = stream_parquet(source, SCHEMAS[name], batch_bytes=batch_bytes)
    return _repartition_table(df, source, name) if spread else df


def _repartition_table(df: DataFrame, source: Location, name: str) -> DataFrame:
    return repartition_if_needed(
        df, source, None if name in _KEYLESS_TABLES else df.columns[0]
    )


def repartition_if_needed(
    df: DataFrame, source: Location, partition_key: str | None
) -> DataFrame:
    """Repartition ``df`` only if scanning ``source`` would leave most cores idle, as with a single row group."""
    num_cores = source.spark.sparkContext.defaultParallelism
    source_df = source.spark.read.schema(df.schema).parquet(source.path)
    num_splits = source_df.rdd.getNumPartitions()
    if num_splits > num_cores:
        return df
    # A split is empty if no row group starts in it. Detecting this reads only the Parquet footers.
    non_empty_splits = (
        source_df.select(F.spark_partition_id()).distinct().count()
        if num_splits > 1
        else 1
    )
    target_partitions = min(num_cores, source.size() // MIN_BYTES_PER_TASK)
    if target_partitions <= 2 * max(non_empty_splits, 1):
        return df
    # Prefer hash partitioning: round-robin partitioning makes Spark sort the rows first.
    return (
        df.repartition(target_partitions, partition_key)
        if partition_key
        else df.repartition(target_partitions)
    )


def stream_parquet(
    source: Location,
    schema: str,
    batch_files: int | None = None,
    batch_bytes: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Stream existing and new Parquet files at ``source``, oldest first. Set ``nested`` to include subdirectories."""
    if source.is_file():
        # The file source only monitors directories and globs, so pass a single file as a glob pattern.
        source = source.parent / f"{{{source.name}}}"
    reader = file_stream_reader(source.spark, batch_files, batch_bytes)
    return reader.schema(schema).parquet(source.path, recursiveFileLookup=nested)


def file_stream_reader(
    spark: SparkSession, batch_files: int | None = None, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default Spark skips those a week older than the newest."""
    limits = {"maxFilesPerTrigger": batch_files, "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.options(
        maxFileAge="36500d", **{key: limit for key, limit in limits.items() if limit}
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can prune joins and unions that use it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
