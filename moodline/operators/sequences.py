"""Prepare texts as training data for sequence models: one row per time step, and class-balanced minibatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.text import vector_words
from moodline.operators.lookup import lookup_join
from moodline.operators.ordering import running_totals_in_order
from moodline.operators.word_table import SEQUENCE_LENGTH, WordTable

MINIBATCH_SIZE = 64


def sequence_steps(
    df: DataFrame,
    key: str,
    text: Column,
    vectors: WordTable,
    max_len: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Explode each text's first ``max_len`` in-vocabulary words with their vectors; ``is_last`` marks the label step."""
    in_vocab = vectors.known_words(df, vector_words(text), max_len).select(
        key, "known", F.size("known").alias("length")
    )
    steps = in_vocab.select(
        key, "length", F.posexplode("known").alias("step_no", "word")
    )
    is_last = F.col("step_no") == F.col("length") - 1
    with_vectors = lookup_join(steps, vectors.entries, ["word"], checkpoint=False)
    return with_vectors.select(key, "step_no", "word", "vec", is_last.alias("is_last"))


def interleave_labels(reviews: DataFrame) -> DataFrame:
    """Add ``example_no``, which interleaves each data set's positive and negative reviews in file path order.

    Only the rank within a label requires a sort. The interleaved position is derived from that rank
    and the number of reviews with the opposite label.
    """
    keys = ["data_set", "label"]
    ranked = running_totals_in_order(
        reviews, keys, ["file_path"], {"rank_no": F.lit(1)}
    )
    opposite_counts = reviews.groupBy("data_set", (-F.col("label")).alias("label")).agg(
        F.count("*").alias("opposites")
    )
    max_preceding_opposites = F.col("rank_no") - (F.col("label") == 1).cast("int")
    example_no = (
        F.col("rank_no")
        - 1
        + F.least(max_preceding_opposites, F.zeroifnull("opposites"))
    )
    return lookup_join(ranked, opposite_counts, keys, "left").select(
        *reviews.columns, example_no.alias("example_no")
    )


def with_minibatches(
    examples: DataFrame, batch_size: int = MINIBATCH_SIZE
) -> DataFrame:
    """Add ``batch_no``, the batch's ``padded_length`` and the ``label_step`` of each example."""
    batched = examples.withColumn("batch_no", F.floor(F.col("example_no") / batch_size))
    return batched.withColumns(
        {
            "padded_length": F.max("known_words").over(
                Window.partitionBy("data_set", "batch_no")
            ),
            "label_step": F.when(F.col("known_words") > 0, F.col("known_words") - 1),
        }
    )
