"""Commands that start streaming jobs. Each job resumes from the checkpoint in its output directory."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodline.cli import inputs
from moodline.cli.inputs import (
    BAYES_MODEL,
    LABELLED_POSTS,
    OUTPUT,
    REVIEW_MODEL,
    SENTENCE_SCORER,
    STOP_WORDS,
    WORD_VECTORS,
)
from moodline.cli.settings import Command, Option, command, positive
from moodline.functions.text import TRACKED_KEYWORDS
from moodline.jobs.training import train_bayes
from moodline.models.bayes import BayesModel
from moodline.sources.files import Location
from moodline.sources.tables import SCHEMAS, stream_parquet
from moodline.sources.topics import FolderTopic, open_topic, open_topics, subscribe
from moodline.streaming import charts, feed, intake, relay, scoring, statistics
from moodline.streaming.job import MicroBatchJob, Schedule, StreamJob
from moodline.streaming.merge import MergeJob
from moodline.streaming.ordered import STEP_ROWS, OrderedJob

_SCHEDULE_OPTIONS = (
    Option(
        "batch-size",
        "the most files, or Kafka messages, in one batch",
        None,
        positive(int),
    ),
    Option(
        "batch-seconds",
        "the time from one batch to the next",
        Schedule.batch_seconds,
        positive(float),
    ),
    Option(
        "run-minutes",
        "the time after which the job stops",
        Schedule.run_minutes,
        positive(float),
    ),
    Option("once", "handle what has arrived so far and stop", False, bool),
)
STREAM_OPTIONS = (
    Option(
        "source",
        "comma-separated topics, each a FOLDER, NAME=FOLDER or kafka://SERVERS/NAME",
    ),
    OUTPUT,
    *_SCHEDULE_OPTIONS,
)
TARGET = Option("target", "the topic to publish to: a FOLDER or kafka://SERVERS/NAME")
STORED = Option(
    "stored",
    "the source is a Parquet table of typed rows, not topics of JSON messages",
    False,
    bool,
)
ROWS_PER_STEP = Option(
    "step-rows",
    "how many rows of a backlog are handled and committed at a time",
    STEP_ROWS,
    positive(int),
)
ORDER = (
    ROWS_PER_STEP,
    Option(
        "merge-first",
        "merge the source first, because several jobs publish to it",
        False,
        bool,
    ),
)

Runner = Callable[[StreamJob, Namespace], None]


def _read_messages(
    spark: SparkSession, settings: Namespace, in_order: bool = False
) -> DataFrame:
    return subscribe(spark, settings.source, settings.batch_size, in_order)


def _build_schedule(settings: Namespace) -> Schedule:
    return Schedule(not settings.once, settings.batch_seconds, settings.run_minutes)


def _run_jobs(settings: Namespace, *stages: tuple[StreamJob, DataFrame]) -> None:
    for job, _ in stages:
        if isinstance(job, OrderedJob):
            job.step_rows = settings.step_rows
    _build_schedule(settings).run(*stages)


def _run_on_messages(job: StreamJob, settings: Namespace) -> None:
    """Run a job on the source topics, merging them first if it needs a total order across multiple producers."""
    spark = job.output.spark
    in_order = isinstance(job, OrderedJob)
    first_topic, *other_topics = open_topics(spark, settings.source)
    if in_order and (
        settings.merge_first or other_topics or not isinstance(first_topic, FolderTopic)
    ):
        _run_on_merged(job, settings, lambda messages: messages)
    else:
        _run_jobs(settings, (job, _read_messages(spark, settings, in_order)))


def _run_on_merged(
    job: StreamJob, settings: Namespace, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Run a job downstream of a dedicated merge job that forwards all available messages without waiting."""
    merged = FolderTopic(job.output / "merged", "merged")
    merge_job = MergeJob(job.output / "merge", merged, max_wait_seconds=0)
    _run_jobs(
        settings,
        (merge_job, _read_messages(job.output.spark, settings, in_order=True)),
        (job, transform(merged.stream())),
    )


def _run_on_table(job: StreamJob, settings: Namespace, table_name: str) -> None:
    max_files = None if isinstance(job, OrderedJob) else settings.batch_size
    _run_jobs(
        settings,
        (
            job,
            stream_parquet(
                Location(job.output.spark, settings.source),
                SCHEMAS[table_name],
                max_files,
            ),
        ),
    )


def _run_on_posts(job: MicroBatchJob, settings: Namespace) -> None:
    if settings.stored:
        _run_on_table(job, settings, "posts")
    else:
        _run_on_messages(scoring.from_raw_topic(job), settings)


def _run_on_feed(job: StreamJob, settings: Namespace) -> None:
    if settings.stored:
        _run_on_table(job, settings, "feed_records")
    else:
        _run_on_merged(job, settings, relay.feed_records)


@command(
    "receive",
    Option("source", "the folder into which a receiver drops text files"),
    OUTPUT,
    TARGET,
    *_SCHEDULE_OPTIONS,
)
def receive(spark: SparkSession, settings: Namespace) -> None:
    """Publish lines from text files in a landing directory to a topic, in file and line order."""
    job = intake.DropFolderJob(
        Location(spark, settings.output), open_topic(spark, settings.target)
    )
    job.run(
        intake.stream_lines(spark, settings.source, settings.batch_size),
        _build_schedule(settings),
    )


@command(
    "collect",
    *STREAM_OPTIONS,
    TARGET,
    Option(
        "keywords", "comma-separated keywords to follow", ",".join(TRACKED_KEYWORDS)
    ),
    Option(
        "flatten-lines",
        "replace escaped line breaks in the forwarded JSON by spaces",
        False,
        bool,
    ),
)
def collect(spark: SparkSession, settings: Namespace) -> DataFrame | None:
    """Forward the messages that mention a tracked keyword to the raw topic."""
    keywords = [
        keyword.strip() for keyword in settings.keywords.split(",") if keyword.strip()
    ]
    output = Location(spark, settings.output)
    target = open_topic(spark, settings.target)
    job = intake.CollectorJob(output, target, keywords, settings.flatten_lines)
    _run_on_messages(job, settings)
    return job.read() if isinstance(target, FolderTopic) else None


@command("archive", *STREAM_OPTIONS, STORED)
def archive(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Append unparsed raw messages or stored posts to a gzipped JSON Lines archive."""
    output = Location(spark, settings.output)
    if settings.stored:
        _run_on_table(job := intake.ArchiveJob(output), settings, "posts")
    else:
        _run_on_messages(job := intake.RawArchiveJob(output), settings)
    return job.read()


@command(
    "merge",
    *STREAM_OPTIONS,
    ROWS_PER_STEP,
    Option("target", "the folder that gets the feed"),
    Option(
        "expect",
        "comma-separated topics to wait for from the start, if not those named in the source",
        None,
    ),
    Option(
        "max-wait-seconds",
        "how long a message waits for idle topics; without it, until they speak",
        None,
        float,
    ),
)
def merge(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Merge topics, partitions and producers into one feed, in arrival order, for any downstream job to read."""
    target = open_topic(spark, settings.target)
    source_names = [topic.name for topic in open_topics(spark, settings.source)]
    if not isinstance(target, FolderTopic):
        raise SettingsError(
            "the target must be a folder, because Kafka would number the messages anew"
        )
    expected_topics = (
        [name.strip() for name in settings.expect.split(",")]
        if settings.expect
        else source_names
    )
    job = MergeJob(
        Location(spark, settings.output),
        target,
        expected_topics,
        settings.max_wait_seconds,
    )
    _run_jobs(settings, (job, _read_messages(spark, settings, in_order=True)))
    return job.read()


@command("score", *STREAM_OPTIONS, TARGET, BAYES_MODEL, STOP_WORDS, *SENTENCE_SCORER)
def score(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Score English posts with the sentence scorer and the Bayes model, and publish ten-field records."""
    job = scoring.SentimentJob(
        Location(spark, settings.output),
        open_topic(spark, settings.target),
        inputs.load_sentence_scorer(spark, settings),
        inputs.load_tokenizer(spark, settings),
        BayesModel.load(Location(spark, settings.bayes_model)),
    )
    return job.run(_read_messages(spark, settings), _build_schedule(settings)).read()


@command("score-located", *STREAM_OPTIONS, STORED, TARGET, *SENTENCE_SCORER)
def score_located(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Score geotagged English posts by their longest sentence, and write each batch as TSV files."""
    output = Location(spark, settings.output)
    target = open_topic(spark, settings.target)
    job = scoring.GeoSentimentJob(
        output, target, inputs.load_sentence_scorer(spark, settings)
    )
    _run_on_posts(job, settings)
    return job.read()


@command("score-deep", *STREAM_OPTIONS, TARGET, REVIEW_MODEL, *WORD_VECTORS)
def score_deep(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Score posts in any language with the word-vector model, and publish them to the deep channel."""
    output = Location(spark, settings.output)
    target = open_topic(spark, settings.target)
    job = scoring.VectorSentimentJob(
        output, target, inputs.load_review_scorer(spark, settings)
    )
    return job.run(_read_messages(spark, settings), _build_schedule(settings)).read()


@command(
    "statistics",
    *STREAM_OPTIONS,
    *ORDER,
    Option("geo-topic", "the topic for locations"),
    Option("lang-topic", "the topic for language counts"),
    Option("fans-topic", "the topic for follower-level counts"),
)
def publish_statistics(spark: SparkSession, settings: Namespace) -> None:
    """Read the raw topic and publish locations, language counts and follower-level counts to separate topics."""
    topics = (
        open_topic(spark, address)
        for address in (settings.geo_topic, settings.lang_topic, settings.fans_topic)
    )
    job = statistics.StatisticsJob(Location(spark, settings.output), *topics)
    _run_on_messages(job, settings)


@command("relay", *STREAM_OPTIONS, TARGET)
def relay_lines(spark: SparkSession, settings: Namespace) -> None:
    """Republish ten-field records from the result topic as JSON, and quarantine invalid ones."""
    job = relay.RelayJob(
        Location(spark, settings.output), open_topic(spark, settings.target)
    )
    job.run(_read_messages(spark, settings), _build_schedule(settings))


@command(
    "chain",
    *STREAM_OPTIONS,
    Option("result-topic", "the topic in which scoring and relay meet"),
    TARGET,
    *LABELLED_POSTS,
    BAYES_MODEL,
    STOP_WORDS,
    *SENTENCE_SCORER,
)
def chain(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Train and save the Bayes model, then run the scoring and relay jobs and update the dashboard counters."""
    output = Location(spark, settings.output)
    tokenizer = inputs.load_tokenizer(spark, settings)
    model = train_bayes(
        inputs.read_labelled_posts(spark, settings),
        tokenizer,
        Location(spark, settings.bayes_model),
    )
    result_topic = open_topic(spark, settings.result_topic)
    scorer = inputs.load_sentence_scorer(spark, settings)
    scoring_job = scoring.SentimentJob(
        output / "scoring", result_topic, scorer, tokenizer, model
    )
    relay_job = relay.CountingRelayJob(
        output / "relay", open_topic(spark, settings.target)
    )
    relay.run_scoring_and_relay(
        _read_messages(spark, settings),
        scoring_job,
        relay_job,
        _build_schedule(settings),
    )
    return relay_job.read()


@command("interval-mood", *STREAM_OPTIONS, STORED, *SENTENCE_SCORER)
def interval_mood(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Track the post count and the sentiment of English posts per 15-second window."""
    job = statistics.IntervalMoodJob(
        Location(spark, settings.output), inputs.load_sentence_scorer(spark, settings)
    )
    _run_on_posts(job, settings)
    return job.read()


@command("language-mood", *STREAM_OPTIONS, *ORDER, STORED, TARGET, *SENTENCE_SCORER)
def language_mood(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Publish sentiment per language over a 100-post window that slides every 80 posts."""
    output = Location(spark, settings.output)
    target = open_topic(spark, settings.target)
    job = statistics.LanguageMoodJob(
        output, target, inputs.load_sentence_scorer(spark, settings)
    )
    _run_on_posts(job, settings)
    return job.read()


@command("frequent-terms", *STREAM_OPTIONS, STORED, STOP_WORDS)
def frequent_terms(spark: SparkSession, settings: Namespace) -> DataFrame:
    """Track the most frequent terms across the entire stream."""
    job = statistics.FrequentTermsJob(
        Location(spark, settings.output), inputs.load_tokenizer(spark, settings)
    )
    _run_on_posts(job, settings)
    return job.read()


def _make_table_command(
    name: str, job_type: type[StreamJob], runner: Runner
) -> Command:
    """Build the command for a job that only needs a source and an output directory for its table."""

    def run_job(spark: SparkSession, settings: Namespace) -> DataFrame:
        runner(job := job_type(Location(spark, settings.output)), settings)
        return job.read()

    run_job.__doc__ = job_type.__doc__
    order_options = ORDER if issubclass(job_type, OrderedJob) else ()
    options = {
        _run_on_messages: order_options,
        _run_on_posts: (STORED,),
        _run_on_feed: (STORED, ROWS_PER_STEP),
    }[runner]
    return command(name, *STREAM_OPTIONS, *options)(run_job)


COMMANDS = (
    receive,
    collect,
    archive,
    merge,
    _make_table_command(
        "first-deliveries", intake.DeduplicatePostsJob, _run_on_messages
    ),
    score,
    score_located,
    score_deep,
    publish_statistics,
    relay_lines,
    chain,
    interval_mood,
    language_mood,
    frequent_terms,
    _make_table_command(
        "posting-languages", statistics.PostingTimeLanguagesJob, _run_on_posts
    ),
    _make_table_command("author-profiles", statistics.AuthorProfilesJob, _run_on_posts),
    _make_table_command("language-chart", charts.LanguageChartJob, _run_on_messages),
    _make_table_command("follower-chart", charts.FollowerChartJob, _run_on_messages),
    _make_table_command("geo-density", charts.GeoDensityJob, _run_on_messages),
    _make_table_command("topic-monitor", charts.TopicMonitorJob, _run_on_messages),
    _make_table_command("comment-wall", feed.CommentWallJob, _run_on_feed),
    _make_table_command("trend", feed.TrendJob, _run_on_feed),
    _make_table_command("rate-cap", feed.RateLimitJob, _run_on_feed),
    _make_table_command("buffer-shedding", feed.LoadSheddingJob, _run_on_feed),
    _make_table_command("channel-join", feed.ChannelJoinJob, _run_on_feed),
    _make_table_command("latest-scores", feed.LatestScoresJob, _run_on_feed),
)
