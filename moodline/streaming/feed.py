"""Streaming jobs that build dashboard views from the scored records on the sentiment and deep channels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodline.functions.clock import interval_start
from moodline.functions.messages import (
    DEEP_CHANNEL,
    DEEP_TAG,
    SENTIMENT_CHANNEL,
    strip_id_tag,
)
from moodline.functions.polarity import sentiment_emoji, mood
from moodline.functions.text import preview
from moodline.operators.lookup import lookup_join
from moodline.operators.ordering import running_totals, top_n_per_key
from moodline.sources.files import Location
from moodline.sources.scratch import materialize
from moodline.sources.stored import BatchTable, ServingTable, SlotIndexedTable
from moodline.sources.tables import SCHEMAS
from moodline.streaming.job import Batch, MicroBatchJob, StreamJob
from moodline.streaming.ordered import OrderedJob
from moodline.streaming.state import RunningCounters

_POLARITY_COLUMNS = ("nlp_polarity", "nb_polarity", "dl_polarity")


def _is_channel(channel: str) -> Column:
    return F.col("channel") == channel


class CommentWallJob(StreamJob):
    """Writes a sentiment emoji and a text preview for each record and scoring method, partitioned by method."""

    def __init__(self, output: Location):
        super().__init__(output)
        self.folder = output / "wall"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build a Parquet file sink partitioned by scoring method."""
        moods = stream.select(
            "msg_offset",
            preview(F.col("text")).alias("preview"),
            F.when(_is_channel(SENTIMENT_CHANNEL), mood(F.col("nlp_polarity"))).alias(
                "nlp"
            ),
            F.when(_is_channel(SENTIMENT_CHANNEL), mood(F.col("nb_polarity"))).alias(
                "nb"
            ),
            F.when(
                _is_channel(DEEP_CHANNEL), mood(F.col("dl_polarity"), has_neutral=False)
            ).alias("dl"),
        )
        unpivoted = moods.unpivot(
            ["msg_offset", "preview"], ["nlp", "nb", "dl"], "method_name", "mood"
        ).dropna()
        lines = unpivoted.withColumn(
            "wall_line", F.concat_ws(" ", sentiment_emoji(F.col("mood")), "preview")
        ).drop("preview")
        return (
            lines.writeStream.format("parquet")
            .partitionBy("method_name")
            .option("path", self.folder.path)
        )

    def read(self, method: str | None = None) -> DataFrame:
        """Return the comment wall lines, optionally filtered by scoring method."""
        reader = self.output.spark.read.schema(
            "msg_offset bigint, mood string, wall_line string, method_name string"
        )
        lines = reader.parquet(self.folder.path).select(
            "msg_offset", "method_name", "mood", "wall_line"
        )
        return lines.filter(F.col("method_name") == method) if method else lines


class TrendJob(MicroBatchJob):
    """Tracks cumulative positive and negative counts per method and tick (default: 2 s), including empty ticks."""

    def __init__(self, output: Location, tick_seconds: int = 2):
        super().__init__(output)
        nlp, nb, dl = map(F.col, _POLARITY_COLUMNS)
        self._conditions = {
            "nlp_positive": _is_channel(SENTIMENT_CHANNEL) & (nlp == 1),
            "nlp_negative": _is_channel(SENTIMENT_CHANNEL) & (nlp == -1),
            "nb_positive": _is_channel(SENTIMENT_CHANNEL) & (nb == 1),
            "nb_negative": _is_channel(SENTIMENT_CHANNEL) & (nb == -1),
            "dl_positive": _is_channel(DEEP_CHANNEL) & (dl == 1),
            "dl_negative": _is_channel(DEEP_CHANNEL) & ~dl.eqNullSafe(1),
        }
        self._trend = RunningCounters(
            output / "trend", self._conditions, tick_seconds, fill_gaps=True
        )

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select the arrival time, channel and polarity columns."""
        return stream.select("arrived_at", "channel", *_POLARITY_COLUMNS)

    def process(self, batch: Batch) -> None:
        """Add the batch to the running counts."""
        self._trend.add(batch.rows, batch.number)

    def read(self) -> DataFrame:
        """Return the cumulative counts, one row per tick."""
        cumulative_cols = (
            F.col(f"{name}_so_far").alias(name) for name in self._conditions
        )
        return self._trend.read("tick_start").select("tick_start", *cumulative_cols)


class RateLimitJob(MicroBatchJob):
    """Limits the feed to the first ``per_window`` records of each window and counts the dropped records."""

    _SCHEMA = """window_start timestamp, received bigint,
        kept array<struct<msg_offset bigint, channel string, record_id string>>"""

    def __init__(
        self, output: Location, per_window: int = 50, window_seconds: int = 15
    ):
        super().__init__(output)
        self.per_window = per_window
        self.window_seconds = window_seconds
        self._windows = ServingTable(output / "windows", self._SCHEMA, self._merge)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select each record's window start, offset, channel and id."""
        window_start = interval_start("arrived_at", self.window_seconds).alias(
            "window_start"
        )
        return stream.select(window_start, "msg_offset", "channel", "record_id")

    def process(self, batch: Batch) -> None:
        """Upsert each window's record count and first records, keeping the lowest offsets across batches."""
        first_records = top_n_per_key(
            batch.rows, ["window_start"], ["msg_offset"], self.per_window, "slot_no"
        )
        candidates = first_records.select(
            "window_start",
            F.array(F.struct("msg_offset", "channel", "record_id")).alias("kept"),
        )
        counts = batch.rows.groupBy("window_start").agg(F.count("*").alias("received"))
        self._windows.upsert(
            candidates.unionByName(counts, allowMissingColumns=True), batch.number
        )

    def read(self) -> DataFrame:
        """Return the retained records with their position in the window and the window's dropped count."""
        dropped_count = (F.col("received") - F.size("kept")).alias("dropped")
        exploded = self._windows.read().select(
            "window_start", dropped_count, F.posexplode("kept").alias("place", "record")
        )
        return exploded.selectExpr(
            "record.msg_offset",
            "window_start",
            "place + 1 AS slot_no",
            "record.channel",
            "record.record_id",
            "dropped",
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        first_records = F.slice(
            F.sort_array(F.flatten(F.collect_list("kept"))), 1, self.per_window
        )
        return df.groupBy("window_start").agg(
            F.sum("received").alias("received"), first_records.alias("kept")
        )


class LoadSheddingJob(OrderedJob):
    """Bounds each channel's backlog: on overflow, drops the ``shed`` records after the oldest ``protected`` ones.

    The buffer is not simulated sequentially. A record's row number within its channel determines which
    overflow drops it and which arrival triggers that overflow, so all records are evaluated in parallel.
    """

    def __init__(
        self,
        output: Location,
        capacity: int = 2_000,
        protected: int = 50,
        shed: int = 200,
    ):
        if not (protected >= 0 and 0 < shed <= capacity - protected):
            raise ValueError(
                "the shed records must fit between the protected ones and the newest"
            )
        super().__init__(output)
        self.capacity = capacity
        self.protected = protected
        self.shed = shed
        schema = (
            "msg_offset bigint, channel string, buffer_place int, shed_by_offset bigint"
        )
        self._fates = BatchTable(output / "fates", schema)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select each record's channel, offset and sender."""
        return stream.select("channel", "msg_offset", "sender")

    def process(self, batch: Batch) -> None:
        """Write the records dropped by this batch and the resulting buffer state.

        Previously buffered records are renumbered as new arrivals, which produces the same overflows.
        """
        buffered = self._fates.batch(batch.number - 1).filter(
            F.col("buffer_place").isNotNull()
        )
        queue = buffered.select("channel", "msg_offset").unionByName(
            batch.rows.drop("sender")
        )
        numbered = running_totals(
            queue, ["channel"], "msg_offset", {"record_no": F.lit(1)}
        )

        record_no = F.col("record_no")
        excess = record_no - self.capacity - 1
        overflows = numbered.filter((excess >= 0) & (excess % self.shed == 0)).select(
            "channel",
            F.floor(excess / self.shed).alias("overflow_no"),
            F.col("msg_offset").alias("shed_by_offset"),
        )
        with_overflow_no = numbered.withColumn(
            "overflow_no", F.floor((record_no - self.protected - 1) / self.shed)
        )
        outcomes = with_overflow_no.join(overflows, ["channel", "overflow_no"], "left")

        overflow_count = F.greatest(
            F.ceil((F.col("group_total.record_no") - self.capacity) / self.shed),
            F.lit(0),
        )
        buffer_position = F.when(record_no <= self.protected, record_no).when(
            F.col("shed_by_offset").isNull(), record_no - overflow_count * self.shed
        )
        self._fates.append(
            outcomes.withColumn("buffer_place", buffer_position), batch.number
        )

    def read(self) -> DataFrame:
        """Return all records, either dropped by the arrival at ``shed_by_offset`` or buffered at ``buffer_place``."""
        dropped = self._fates.read().filter(F.col("shed_by_offset").isNotNull())
        return dropped.unionByName(
            self._fates.last_batch().filter(F.col("buffer_place").isNotNull())
        )


class ChannelJoinJob(MicroBatchJob):
    """Joins each sentiment record to the deep records for the same post that arrive within ``max_gap_seconds``.

    Spark's stream-stream outer join emits unmatched rows only once the watermark passes them, which
    never happens for the final rows. This job writes each record immediately, even if unmatched, and
    filters out the unmatched row on read once a later batch finds a match.
    """

    # Time slot width as a multiple of the maximum gap. Wider slots replicate fewer records but compare more pairs.
    SLOT_GAPS = 4
    # A skewed (id, slot) key is salted into parts with about this many candidate pairs each.
    PAIRS_PER_PART = 1_000_000

    def __init__(self, output: Location, max_gap_seconds: int = 60):
        super().__init__(output)
        self._max_gap = max_gap_seconds * 1_000_000
        record_fields = (
            "record_id string, nlp_polarity int, nb_polarity int, dl_polarity int"
        )
        history_schema = (
            f"msg_offset bigint, micros bigint, channel string, {record_fields}"
        )
        self._history = SlotIndexedTable(
            output / "history", history_schema, self._slot()
        )
        pair_schema = f"sentiment_offset bigint, deep_offset bigint, {record_fields}, found_later boolean"
        self._pairs = BatchTable(output / "pairs", pair_schema)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Select sentiment records and tagged deep records, normalizing ``record_id`` to the post id."""
        is_tagged = _is_channel(DEEP_CHANNEL) & F.col("record_id").startswith(DEEP_TAG)
        post_id = (
            F.when(is_tagged, strip_id_tag(F.col("record_id")))
            .otherwise(F.col("record_id"))
            .alias("record_id")
        )
        records = stream.filter(_is_channel(SENTIMENT_CHANNEL) | is_tagged)
        return records.select(
            "msg_offset",
            F.unix_micros("arrived_at").alias("micros"),
            "channel",
            post_id,
            *_POLARITY_COLUMNS,
        )

    def process(self, batch: Batch) -> None:
        """Write the pairs in which at least one side is new, plus new unmatched sentiment records."""
        new_records = self._history.append(batch.rows, batch.number)
        records = new_records.withColumn("is_new", F.lit(True))
        if batch.number:
            history = self._history.read_near(
                new_records.select(self._slots_in_reach()), batch.number
            )
            earliest, latest = new_records.agg(
                F.min("micros") - self._max_gap, F.max("micros") + self._max_gap
            ).first()
            history_in_range = history.filter(
                F.col("micros").between(F.lit(earliest), F.lit(latest))
            )
            records = records.unionByName(
                history_in_range.withColumn("is_new", F.lit(False))
            )
        pairs = self._match(records).filter("is_new OR deep_offset IS NOT NULL")
        self._pairs.append(
            pairs.withColumn("found_later", ~F.col("is_new")), batch.number
        )

    def read(self) -> DataFrame:
        """Return all matched pairs and the sentiment records that are still unmatched."""
        pairs = self._pairs.read()
        matched_later = (
            pairs.filter("found_later").select("sentiment_offset").distinct()
        )
        unmatched = pairs.filter(F.col("deep_offset").isNull()).join(
            matched_later, "sentiment_offset", "left_anti"
        )
        return (
            pairs.filter(F.col("deep_offset").isNotNull())
            .unionByName(unmatched)
            .drop("found_later")
        )

    def _slot(self, shift_micros: int = 0) -> Column:
        return F.floor(
            (F.col("micros") + shift_micros) / (self.SLOT_GAPS * self._max_gap)
        )

    def _slots_in_reach(self) -> Column:
        return F.explode(
            F.sequence(self._slot(-self._max_gap), self._slot(self._max_gap))
        ).alias("slot")

    def _match(self, records: DataFrame) -> DataFrame:
        """Join on id and time slot, so that records with a frequent id are compared only to those close in time."""
        join_keys = ["record_id", "slot"]
        sentiment_df = (
            records.filter(_is_channel(SENTIMENT_CHANNEL))
            .withColumn("slot", self._slot())
            .drop("dl_polarity")
        )
        deep_df = records.filter(_is_channel(DEEP_CHANNEL)).select(
            "*", self._slots_in_reach()
        )
        n_sentiment = F.count_if(_is_channel(SENTIMENT_CHANNEL))
        n_deep = F.count_if(_is_channel(DEEP_CHANNEL))
        n_salts = F.least(
            F.ceil(n_sentiment / self.PAIRS_PER_PART * (n_deep + 1)), n_sentiment
        ).alias("parts")
        salt_counts = (
            sentiment_df.unionByName(deep_df, allowMissingColumns=True)
            .groupBy(*join_keys)
            .agg(n_salts)
        )
        skewed_keys = materialize(salt_counts.filter("parts > 1"))
        if not skewed_keys.isEmpty():
            sentiment_df, deep_df = _salt_skewed_keys(
                sentiment_df, deep_df, skewed_keys, join_keys
            )
            join_keys.append("part")

        rename_map = {
            name: f"deep_{name}" for name in (*join_keys, "micros", "is_new")
        } | {"msg_offset": "deep_offset"}
        join_conditions = [
            *(F.col(key) == F.col(rename_map[key]) for key in join_keys),
            F.abs(F.col("micros") - F.col("deep_micros")) <= self._max_gap,
            F.col("is_new") | F.col("deep_is_new"),
        ]
        deep_scores = deep_df.select(*rename_map, "dl_polarity").withColumnsRenamed(
            rename_map
        )
        return sentiment_df.withColumnRenamed("msg_offset", "sentiment_offset").join(
            deep_scores, join_conditions, "left"
        )


def _salt_skewed_keys(
    sentiment_df: DataFrame,
    deep_df: DataFrame,
    skewed_keys: DataFrame,
    join_keys: list[str],
) -> tuple[DataFrame, DataFrame]:
    """For each skewed key, assign sentiment records one salt (``part``) and replicate deep records across all salts.

    Skewed keys have few input bytes but many pairs, so the partition count is fixed to stop AQE coalescing them.
    """
    n_partitions = int(
        skewed_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_salts = F.coalesce("parts", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count = lookup_join(
            df, skewed_keys, join_keys, "left", checkpoint=False
        )
        return (
            with_salt_count.withColumn("part", salt)
            .drop("parts")
            .repartition(n_partitions, *join_keys, "part")
        )

    offset_hash = F.xxhash64("msg_offset")
    sentiment_salt = F.when(F.col("record_id").isNull(), offset_hash).otherwise(
        F.pmod(offset_hash, n_salts)
    )
    return salt_and_repartition(sentiment_df, sentiment_salt), salt_and_repartition(
        deep_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )


class LatestScoresJob(MicroBatchJob):
    """Maintains one row per post with the latest scores from both channels."""

    _SCHEMA = """post_key string, record_count bigint,
        sentiment struct<sentiment_offset bigint, nlp_polarity int, nb_polarity int>,
        deep struct<deep_offset bigint, dl_polarity int>"""

    def __init__(self, output: Location):
        super().__init__(output)
        self.without_id = BatchTable(output / "without_id", SCHEMAS["feed_records"])
        self._scores = ServingTable(output / "scores", self._SCHEMA, self._merge)

    def narrow(self, stream: DataFrame) -> DataFrame:
        """Filter the stream to the sentiment and deep channels."""
        return stream.filter(_is_channel(SENTIMENT_CHANNEL) | _is_channel(DEEP_CHANNEL))

    def process(self, batch: Batch) -> None:
        """Upsert the records that have an id and quarantine the rest in ``without_id``."""
        record_id = F.col("record_id")
        offset = F.col("msg_offset")
        self.without_id.append(batch.rows.filter(record_id.isNull()), batch.number)
        sentiment_struct = F.struct(
            offset.alias("sentiment_offset"), "nlp_polarity", "nb_polarity"
        )
        deep_struct = F.struct(offset.alias("deep_offset"), "dl_polarity")
        updates = batch.rows.filter(record_id.isNotNull()).select(
            F.when(_is_channel(DEEP_CHANNEL), strip_id_tag(record_id))
            .otherwise(record_id)
            .alias("post_key"),
            F.lit(1).alias("record_count"),
            F.when(_is_channel(SENTIMENT_CHANNEL), sentiment_struct).alias("sentiment"),
            F.when(_is_channel(DEEP_CHANNEL), deep_struct).alias("deep"),
        )
        self._scores.upsert(updates, batch.number)

    def read(self) -> DataFrame:
        """Return the latest scores and the record count for each post."""
        return self._scores.read().select(
            "post_key", "sentiment.*", "deep.*", "record_count"
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        latest_scores = (
            F.max(channel).alias(channel) for channel in ("sentiment", "deep")
        )
        return df.groupBy("post_key").agg(
            F.sum("record_count").alias("record_count"), *latest_scores
        )
