"""Output tables stored as immutable Parquet directories, each committed with a single rename.

Existing output is never overwritten or deleted: newer directories supersede older ones. Tables
therefore stay readable if a job stops at any point, and replaying a batch is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.sources.files import Location
from moodline.sources.tables import empty_table

# Compaction fan-in: the number of directories a serving table compacts into one at the next level.
FOLD_FACTOR = 16

MergeFn = Callable[[DataFrame], DataFrame]


class _BatchFolders:
    def __init__(self, root: Location, schema: str):
        self.root = root
        self.schema = schema

    def _folder(self, batch_no: int) -> Location:
        return self.root / f"batch-{batch_no:010d}"

    def _batch_count(self) -> int:
        """Count batches by exponential search. Batch numbers are contiguous, so no full listing is needed."""
        count, step = 0, 1
        while step:
            if self._folder(count + step - 1).exists():
                count, step = count + step, step * 2
            else:
                step //= 2
        return count

    def _load(self, batch_dirs: list[Location]) -> DataFrame:
        if not batch_dirs:
            return empty_table(self.root.spark, self.schema)
        return self.root.spark.read.schema(self.schema).parquet(
            *(batch_dir.path for batch_dir in batch_dirs)
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(empty_table(self.root.spark, self.schema).schema)

    def _store(self, df: DataFrame, batch_no: int) -> None:
        with self._folder(batch_no).committed(may_exist=True) as staging_dir:
            df.write.parquet(staging_dir.path)


class BatchTable(_BatchFolders):
    """An append-only table with one directory per micro-batch of a single stream."""

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Conform ``df`` to the table schema, write it and return the committed batch."""
        self._store(self._conform(df), batch_no)
        return self.batch(batch_no)

    def batch(self, batch_no: int) -> DataFrame:
        """Read a single batch, or return an empty DataFrame if ``batch_no`` is negative."""
        return self._load([self._folder(batch_no)] if batch_no >= 0 else [])

    def last_batch(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.batch(self._batch_count() - 1)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._load([self.root / "batch-*"] if self._folder(0).exists() else [])


class ServingTable(_BatchFolders):
    """A keyed table that each micro-batch of a single stream upserts into.

    ``merge`` reduces rows to one per key. It must preserve the columns and give the same result
    regardless of how the rows were batched; by default rows are simply appended. A batch writes only
    the keys it updates, so its cost is independent of table size. Every 16th batch also compacts the
    previous 15 directories, every 256th the 15 compacted directories before those, and so on, which
    keeps the number of directories merged on read logarithmic in the number of batches.
    """

    def __init__(self, root: Location, schema: str, merge: MergeFn = lambda df: df):
        super().__init__(root, schema)
        self._merge = merge

    def upsert(self, updates_df: DataFrame, batch_no: int) -> None:
        """Conform ``updates_df`` to the table schema and merge it into the table."""
        df = self._conform(updates_df)
        if dirs_to_compact := self._cover(_first_batch_in(batch_no), batch_no):
            df = df.unionByName(self._load(dirs_to_compact))
        self._store(self._merge(df), batch_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        batch_dirs = self._cover(0, self._batch_count() if before is None else before)
        df = self._load(batch_dirs)
        return self._merge(df) if len(batch_dirs) > 1 else df

    def _cover(self, start: int, end: int) -> list[Location]:
        """Return the minimal set of directories covering the batch range ``[start, end)``."""
        batch_dirs = []
        while end > start:
            batch_dirs.append(self._folder(end - 1))
            end = _first_batch_in(end - 1)
        return batch_dirs


class SlotIndexedTable(BatchTable):
    """A batch table with a data-skipping index from slots (such as ID or time ranges) to batches.

    A lookup reads only the matching batches, so its cost does not grow with the history, which is never rewritten.
    """

    def __init__(self, root: Location, schema: str, slot: Column):
        super().__init__(root, schema)
        self.slot = slot.alias("slot")
        self._holders = ServingTable(root / "slots", "slot bigint, batch_no bigint")

    def append(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Append the batch and add its slots to the index."""
        stored_df = super().append(df, batch_no)
        self._holders.upsert(
            stored_df.select(self.slot, F.lit(batch_no).alias("batch_no")).distinct(),
            batch_no,
        )
        return stored_df

    def read_near(self, slots: DataFrame, before: int) -> DataFrame:
        """Read the batches preceding ``before`` that contain any ``slot`` value in ``slots``."""
        matches = (
            self._holders.read(before)
            .join(slots.distinct(), "slot", "left_semi")
            .select("batch_no")
            .distinct()
        )
        return self._load([self._folder(row.batch_no) for row in matches.collect()])


def sum_by_key(*keys: str) -> MergeFn:
    """Return a merge function that sums every non-key column per key."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    return merge


def latest_by_key(*keys: str) -> MergeFn:
    """Return a merge function that keeps the row with the highest ``batch_no`` per key."""

    def merge(df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.max_by(name, "batch_no").alias(name)
            for name in df.columns
            if name not in keys
        )
        return df.groupBy(*keys).agg(*agg_exprs)

    return merge


def _first_batch_in(batch_no: int) -> int:
    span = 1
    while (batch_no + 1) % (span * FOLD_FACTOR) == 0:
        span *= FOLD_FACTOR
    return batch_no + 1 - span


class VersionedOutput:
    """Versioned output of a batch job: each run writes a new version, and readers use the latest."""

    def __init__(self, root: Location):
        self.root = root

    def latest(self) -> Location:
        """Return the directory of the latest version."""
        versions = self.root.glob("version-*")
        if not versions:
            raise FileNotFoundError(f"nothing has been saved in {self.root.path}")
        return versions[-1]

    def new(self, after: Location | None = None) -> AbstractContextManager[Location]:
        """Open a staging directory for the next version. The commit fails if a concurrent writer commits first.

        A job that builds on an existing version passes it as ``after``, so that it cannot supersede a newer one.
        """
        versions = [after] if after else self.root.glob("version-*")
        next_version = (
            int(versions[-1].name.removeprefix("version-")) + 1 if versions else 1
        )
        return (self.root / f"version-{next_version:06d}").committed()

    def write(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` as the next version and return the committed data."""
        with self.new() as staging_dir:
            df.write.parquet(staging_dir.path, partitionBy=list(partition_by))
        return (
            self.root.spark.read.schema(df.schema)
            .parquet(self.latest().path)
            .select(df.columns)
        )

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.root.spark.read.parquet(self.latest().path)

    def read_partitions(self, partition_col: str, schema: str) -> DataFrame:
        """Read each ``partition_col`` partition from the latest version that contains it."""
        latest_paths = {
            partition.name: partition.path
            for partition in self.root.glob(f"version-*/{partition_col}=*")
        }
        empty_df = empty_table(self.root.spark, schema)
        if not latest_paths:
            return empty_df
        reader = self.root.spark.read.schema(schema).options(
            basePath=self.root.path, ignoreInvalidPartitionPaths=True
        )
        return reader.parquet(*latest_paths.values()).select(empty_df.columns)
