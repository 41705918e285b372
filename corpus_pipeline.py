"""Preprocess raw documents into token ids for training.

    spark-submit --py-files moodline.zip corpus_pipeline.py DATA_DIR OUTPUT_DIR

DATA_DIR contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage writes Parquet for
the next stage to read, so a rerun with the same OUTPUT_DIR skips completed stages.

All stages except the last preserve their input columns, including any extra ones. Empty input produces
empty output, and texts are never truncated. Stages that run Python code lower the session's Arrow
batch size unless it has been set explicitly.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from moodline.llm.batches import set_default_arrow_batch_size
from moodline.llm.decontamination import Decontaminator
from moodline.llm.jaccard import JaccardJoin
from moodline.llm.lines import drop_repeated_lines
from moodline.llm.pieces import PieceTokenizer
from moodline.llm.tables import (
    SENTENCEPIECE_FILE,
    read_corpus_table,
    read_labels,
    tokenizer_path,
)
from moodline.llm.toxicity import ToxicityModel
from moodline.session import build_session
from moodline.sources.files import Location
from moodline.sources.scratch import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents with toxic probability above 0.5.

    Null and empty texts carry no signal, and identical texts get the same prediction. Without labels, all rows are kept.
    """
    set_default_arrow_batch_size(spark)
    return ToxicityModel.fit(docs, read_labels(spark, sf_dir, "toxic")).drop_toxic(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least three documents, keeping each in the one with the largest id.

    All rows are kept, even if their text ends up empty. Null texts stay null, and duplicate rows count once.
    """
    return drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the smallest id, from each group of near-duplicate documents.

    Null, empty and blank texts form one group. Rows with a null id are kept.
    """
    set_default_arrow_batch_size(spark)
    return JaccardJoin().drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a copy of a benchmark item. Null and empty texts are kept."""
    set_default_arrow_batch_size(spark)
    return Decontaminator(
        read_corpus_table(spark, sf_dir, "benchmark")
    ).drop_contaminated(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and decode them as a round-trip check. Null and empty texts get no ids."""
    set_default_arrow_batch_size(spark)
    return PieceTokenizer(spark, tokenizer_path(SENTENCEPIECE_FILE)).encode_documents(
        docs
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_shared_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing their tables to ``output_dir`` or a new shared scratch directory."""
    output = Location(spark, output_dir or scratch_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        if not (output / name).exists():
            with (output / name).committed() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
        docs = spark.read.parquet((output / name).path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="the folder that gets one table for each stage"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
