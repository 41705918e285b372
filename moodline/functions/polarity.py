"""Column expressions for deriving and displaying polarities (1 positive, 0 neutral, -1 negative)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTIMENT_POLARITIES = {"positive": 1, "neutral": 0, "negative": -1}

# Labels of hand-labelled posts: negative, neutral, positive.
LABELS = (0, 2, 4)
# Review labels: negative, positive.
REVIEW_LABELS = (-1, 1)

# Emojis displayed on the comment wall.
SENTIMENT_EMOJIS = {"positive": "😍", "neutral": "😐", "negative": "😭"}

# A live post is classified as positive only if the binary model's probability exceeds this threshold.
SERVING_THRESHOLD = 0.8


def polarity_of_class(sentence_class: Column) -> Column:
    """Map a class or mean class from 0 to 4 to a polarity. Class 0 means 'no prediction' and maps to neutral."""
    is_negative = (sentence_class > 0) & (sentence_class < 2)
    is_positive = (sentence_class >= 3) & (sentence_class < 5)
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def polarity_of_label(label: Column) -> Column:
    """Map a training label to a polarity. Anything other than 0 or 4 is neutral."""
    return F.when(label == 0, -1).when(label == 4, 1).otherwise(0)


def polarity_of_probability(
    p_positive: Column, threshold: float = SERVING_THRESHOLD
) -> Column:
    """Return 1 if the probability exceeds the threshold, otherwise -1."""
    return F.when(p_positive > threshold, 1).otherwise(-1)


def majority(first: Column, second: Column, third: Column) -> Column:
    """Return the majority vote of three polarities, or null if all differ."""
    return F.when((first == second) | (first == third), first).when(
        second == third, second
    )


def mood(polarity: Column, has_neutral: bool = True) -> Column:
    """Map a polarity to its sentiment name. Unmatched values, including null, default to 'negative'."""
    sentiment = F.when(polarity == 1, "positive")
    return (
        sentiment.when(polarity == 0, "neutral") if has_neutral else sentiment
    ).otherwise("negative")


def sentiment_emoji(sentiment: Column) -> Column:
    """Return the emoji for a sentiment name."""
    return F.create_map(
        *(F.lit(part) for pair in SENTIMENT_EMOJIS.items() for part in pair)
    )[sentiment]


def sentiment_counts(polarity: str = "polarity") -> list[Column]:
    """Return the count aggregates ``positive``, ``neutral`` and ``negative``."""
    return [
        F.count_if(F.col(polarity) == value).alias(name)
        for name, value in SENTIMENT_POLARITIES.items()
    ]
