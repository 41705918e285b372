"""Corpus table schemas and readers, and tokenizer file paths."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.sources.files import Location
from moodline.sources.tables import repartition_if_needed, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a full corpus table. Set ``spread`` to repartition it across all cores before expensive per-row work."""
    source = Location(spark, table_path(data_dir, name))
    df = spark.read.schema(SCHEMAS[name]).parquet(source.path)
    return repartition_if_needed(df, source, df.columns[0]) if spread else df


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased as ``label``, from the labels table."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the local directory in ``$TOKENIZER_DIR``."""
    return posixpath.join(
        folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", file_name
    )
