"""Remove boilerplate lines shared by many documents, such as menus, signatures and notices.

Only each line's hash and position are shuffled. The positions to drop are joined back to the documents,
which are rebuilt within their existing partitions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import null_to_empty
from moodline.llm.rows import ROW_KEY, join_by_id, with_row_key
from moodline.operators.lookup import lookup_join
from moodline.sources.scratch import materialize

MIN_CHARS = 20
MIN_DOCUMENTS = 3

_WHITE_SPACE = " \t\n\v\f\r"
# Use 128 bits, since a 64-bit hash would have collisions at a trillion lines.
_LINE_HASH = ("hash_1", "hash_2")


def dedup_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and ``dropped`` line numbers.

    Lines are split on line feeds, numbered from 0, and compared after trimming ASCII whitespace and
    lowercasing A-Z. A line of at least ``min_chars`` code points that occurs under at least
    ``min_documents`` distinct ids is removed everywhere except in the document with the largest of those ids.

    A null or empty text counts as one empty line and is left unchanged; a text with every line removed
    becomes empty. Rows that share an id count as one document, and each gets its own result. Rows with a
    null id do not count towards ``min_documents`` and never keep a duplicate line. There is no limit on
    lines per text. Other columns are ignored, and empty input produces empty output.
    """
    return _apply_line_dedup(documents, min_chars, min_documents).drop("row")


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Apply ``dedup_lines`` to ``text``, preserving all rows and columns and updating ``n_chars`` if present."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    return (
        _apply_line_dedup(documents, min_chars, min_documents)
        .select(row.alias("row"))
        .select("row.*")
    )


def _apply_line_dedup(
    documents: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    rows = with_row_key(documents)
    joined = join_by_id(
        rows, _find_lines_to_drop(rows, min_chars, min_documents), ROW_KEY, "left"
    )
    with_lines = joined.withColumn("lines", _split_lines(F.col("text")))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return with_lines.select(
        "doc_id",
        F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        F.array_size("lines").cast("bigint").alias("n_lines"),
        F.coalesce("dropped", F.array()).alias("dropped"),
        "row",
    )


def _find_lines_to_drop(
    rows: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    lines = rows.select(
        "doc_id",
        *ROW_KEY,
        F.posexplode_outer(_split_lines(F.col("text"))).alias("line_no", "line"),
    )
    long_lines = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE))).filter(
        F.length("line") >= min_chars
    )
    hashes = {name: F.xxhash64(F.lit(name), "line") for name in _LINE_HASH}
    hashed = materialize(
        long_lines.withColumn("line", _lower_ascii(F.col("line")))
        .withColumns(hashes)
        .drop("line")
    )
    doc_freq = hashed.groupBy(*_LINE_HASH).agg(
        F.count_distinct("doc_id").alias("ids"), F.max("doc_id").alias("keeper")
    )
    frequent_lines = doc_freq.filter(F.col("ids") >= min_documents).drop("ids")
    duplicates = lookup_join(hashed, frequent_lines, _LINE_HASH).filter(
        ~F.col("doc_id").eqNullSafe(F.col("keeper"))
    )
    return duplicates.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped")
    )


def _split_lines(text: Column) -> Column:
    return F.split(null_to_empty(text), "\n")


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII letters."""
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
