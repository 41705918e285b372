"""Predefined queries, each applying one operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.batches import null_to_empty
from moodline.llm.decontamination import Decontaminator
from moodline.llm.extraction import extract_main_text
from moodline.llm.fingerprints import fingerprint_documents
from moodline.llm.jaccard import JaccardJoin
from moodline.llm.licences import LicenceModel
from moodline.llm.lines import dedup_lines
from moodline.llm.pieces import PieceTokenizer
from moodline.llm.quality import QualityModel
from moodline.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_corpus_table,
    read_labels,
    tokenizer_path,
)
from moodline.llm.token_counts import count_tokens
from moodline.llm.toxicity import ToxicityModel

CONTEXT_TOKENS = 1_024


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint of each document."""
    return fingerprint_documents(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages", spread=True))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    tokenizer = PieceTokenizer(spark, tokenizer_path(SENTENCEPIECE_FILE))
    return tokenizer.encode_documents(_read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels. Scores >= 0.7 are classified as good."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(4) == 2
    model = QualityModel.fit(
        documents, read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return _verdicts(model.score(documents), is_held_out, 0.7)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document, along with the matching paragraphs."""
    return LicenceModel.fit(spark).scan(_read_documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return JaccardJoin().classes(_read_documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of the remaining text."""
    return dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        F.array_size("dropped").cast("bigint").alias("n_dropped"),
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels. Scores >= 0.5 are classified as toxic."""
    documents = _read_documents(spark, data_dir)
    is_held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        documents, read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _verdicts(model.score(documents), is_held_out, 0.5)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents that exceed the context length."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(BYTE_BPE_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a copy of a benchmark item."""
    return Decontaminator(read_corpus_table(spark, data_dir, "benchmark")).report(
        _read_documents(spark, data_dir)
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents", spread=True)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _verdicts(scores: DataFrame, is_held_out: Column, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
