"""Count-based sliding windows that cover the last ``size`` rows and advance every ``slide`` rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.operators.lookup import lookup_join
from moodline.operators.ordering import running_totals

WINDOW_COLUMNS = """window_no bigint, first_offset bigint, last_offset bigint, last_arrival timestamp,
    last_row_no bigint, counts array<int>"""


def category_no(value: Column, categories: Sequence[str | int]) -> Column:
    """Return the zero-based index of ``value`` in ``categories``, as expected by ``CountWindows``."""
    return (
        (F.array_position(F.lit(list(categories)), value) - 1)
        .cast("int")
        .alias("category_no")
    )


@dataclass(frozen=True)
class CountWindows:
    """Counts rows per category over sliding windows in ``msg_offset`` order, separately for each non-null key.

    Window k covers the rows numbered ``k * slide - size + 1`` to ``k * slide``. Rows are numbered
    in parallel and pre-aggregated within their partitions, so no task processes an entire stream or key.
    """

    categories: int
    keys: tuple[str, ...] = ()
    size: int = 100
    slide: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.slide < self.size:
            raise ValueError("windows must overlap: 0 < slide < size")

    def tally(self, df: DataFrame, open_windows: DataFrame | None = None) -> DataFrame:
        """Aggregate ``(keys, msg_offset, arrived_at, category_no)`` rows into windows, including incomplete ones.

        To resume a stream, pass the incomplete windows from the previous call as ``open_windows``. Windows
        overlap, so there is always at least one, and it records the last row number assigned.
        """
        keys = list(self.keys)
        projected = df.select(*keys, "msg_offset", "arrived_at", "category_no")
        numbered = running_totals(projected, keys, "msg_offset", {"row_no": F.lit(1)})
        if open_windows is not None:
            numbered = self._continue_numbering(numbered, open_windows)

        row_no = F.col("row_no")
        window_numbers = F.sequence(
            F.ceil(row_no / self.slide), F.floor((row_no + self.size - 1) / self.slide)
        )
        partial_counts = numbered.select(
            *keys,
            F.explode(window_numbers).alias("window_no"),
            F.col("msg_offset").alias("first_offset"),
            F.col("msg_offset").alias("last_offset"),
            F.col("arrived_at").alias("last_arrival"),
            row_no.alias("last_row_no"),
            "category_no",
            F.lit(1).alias("amount"),
        )
        if open_windows is not None:
            previous_counts = open_windows.select(
                "*", F.posexplode("counts").alias("category_no", "amount")
            )
            partial_counts = partial_counts.unionByName(
                previous_counts.select(partial_counts.columns)
            )

        count_exprs = (
            F.expr(f"int(sum(if(category_no = {index}, amount, 0)))")
            for index in range(self.categories)
        )
        return partial_counts.groupBy(*keys, "window_no").agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.max_by("last_arrival", "last_row_no").alias("last_arrival"),
            F.max("last_row_no").alias("last_row_no"),
            F.array(*count_exprs).alias("counts"),
        )

    @property
    def is_complete(self) -> Column:
        """True for the windows of ``tally`` whose last row has arrived."""
        return F.col("last_row_no") == F.col("window_no") * self.slide

    def complete(self, df: DataFrame) -> DataFrame:
        """Return the complete windows of an entire table, each with its size as ``row_count``."""
        row_count = F.least("last_row_no", F.lit(self.size)).cast("int")
        return (
            self.tally(df).filter(self.is_complete).withColumn("row_count", row_count)
        )

    def _continue_numbering(
        self, numbered: DataFrame, open_windows: DataFrame
    ) -> DataFrame:
        row_offsets = open_windows.groupBy(*self.keys).agg(
            F.max("last_row_no").alias("seen")
        )
        if self.keys:
            joined = lookup_join(
                numbered, row_offsets, self.keys, "left", checkpoint=False
            )
        else:
            joined = numbered.withColumn("seen", row_offsets.scalar())
        return joined.withColumn("row_no", F.col("row_no") + F.zeroifnull("seen"))
