"""Text file I/O for labelled CSV, review directories, word lists, word vectors and TSV exports."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.sources.files import Location
from moodline.sources.tables import LABELLED_SCHEMA, SCHEMAS

# Escape quotes by doubling them and preserve whitespace, so that any text survives a round trip.
TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_labelled_csv(
    spark: SparkSession, path: str, data_set: str, multi_line: bool = False
) -> DataFrame:
    """Read labelled posts from headerless six-column CSV files. Values of the wrong type become null.

    Enable ``multi_line`` only if the text contains line breaks: it makes the files unsplittable.
    """
    df = spark.read.csv(path, schema=LABELLED_SCHEMA, escape='"', multiLine=multi_line)
    return df.withColumn("data_set", F.lit(data_set))


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a file with one word per line, such as a stop word list."""
    return spark.read.text(path).toDF("word")


def read_word_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV lexicon of words and integer scores, keeping the highest score for duplicate words."""
    scores_df = spark.read.csv(
        path, schema=SCHEMAS["word_scores"], sep="\t", quote=""
    ).dropna()
    return scores_df.groupBy("word").agg(F.max("score").alias("score"))


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read word vectors in word2vec/GloVe text format: one word and its space-separated values per line.

    A header line parses as a vector of the wrong dimension, which ``WordTable.of_vectors`` filters out.
    """
    parts = F.split(F.trim("value"), " ", 2)
    vec = F.split(F.get(parts, 1), " ").try_cast("array<float>")
    return (
        spark.read.text(path)
        .groupBy(parts[0].alias("word"))
        .agg(F.max(vec).alias("vec"))
    )


def read_review_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read files as ``(file_path, body)``, replacing the ``folder`` path prefix with 'corpus'."""
    children = Location(spark, folder).glob("*")
    if not children:
        raise FileNotFoundError(f"no files in {folder}")
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)

    def to_corpus_path(uri_col: str) -> Column:
        # Escape "+" so it is not decoded as a space, and normalise local URIs, which may have one slash or three.
        path = F.url_decode(
            F.replace(F.regexp_replace(uri_col, ":///", ":/"), F.lit("+"), F.lit("%2B"))
        )
        return F.concat(
            F.lit("corpus"), F.substr(path, F.lit(len(children[0].parent.path) + 1))
        ).alias("file_path")

    reviews_df = files_df.select(
        to_corpus_path("_metadata.file_path"), F.col("value").alias("body")
    )
    # The reader skips zero-byte files, so recover them from its file listing.
    skipped_df = (
        _get_file_listing(files_df)
        .select(to_corpus_path("value"))
        .join(reviews_df, "file_path", "left_anti")
    )
    return reviews_df.unionByName(skipped_df.withColumn("body", F.lit("")))


def _get_file_listing(df: DataFrame) -> DataFrame:
    """Return the input file paths of a scan as a DataFrame. Unlike ``inputFiles``, this keeps them in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    return DataFrame(
        spark._jsparkSession.createDataset(
            paths, jvm.org.apache.spark.sql.Encoders.STRING()
        ),
        spark,
    )


def write_tab_separated(df: DataFrame, path: str, compression: str = "none") -> None:
    """Append ``df`` to a directory as TSV files with a header, one file per task."""
    df.write.options(**TSV_OPTIONS).csv(path, mode="append", compression=compression)


def read_tab_separated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_tab_separated``, distinguishing nulls from empty strings."""
    # An unquoted empty field is always null. A quoted one stays empty only if nullValue is a non-empty sentinel.
    return spark.read.options(**TSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, nullValue=uuid.uuid4().hex
    )
