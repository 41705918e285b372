"""End-to-end CLI tests that run each job in the example config, from text files to dashboard tables."""

import csv
import json
import re
import tomllib
from collections import Counter
from pathlib import Path

import pytest

from moodline import cli
from moodline.cli.settings import SettingsError, parse_settings
from moodline.jobs.exports import look_up_record
from moodline.plans import dashboard_sql, intake_sql, scoring_sql
from moodline.sources.files import Location
from moodline.sources.stored import VersionedOutput
from moodline.sources.tables import SCHEMAS, table_path
from moodline.sources.topics import open_topic
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "conf" / "example.toml"


def write(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content, encoding="utf-8")


@pytest.fixture(scope="module")
def home(sample_dir, tmp_path_factory):
    """Create a directory with the example config and export the sample tables to the text files it references."""
    root = tmp_path_factory.mktemp("home")
    config_text = EXAMPLE_CONFIG_PATH.read_text().replace(
        "material/word_vectors.parquet", table_path(sample_dir, "word_vectors")
    )
    write(
        root / "settings.toml", re.sub(r'(?<=")(?=\w+/|drop")', f"{root}/", config_text)
    )

    input_dir = root / "material"
    write(
        input_dir / "stop_words.txt",
        "".join(
            f"{row['word']}\n" for row in read_table_rows(sample_dir, "stop_words")
        ),
    )
    scores = (
        f"{row['word']}\t{row['score']}\n"
        for row in read_table_rows(sample_dir, "word_scores")
    )
    write(input_dir / "word_scores.tsv", "".join(scores))
    for review in read_table_rows(sample_dir, "review_files"):
        write(
            input_dir / "reviews" / review["file_path"].removeprefix("corpus/"),
            review["body"],
        )
    (input_dir / "labelled").mkdir()
    for post in read_table_rows(sample_dir, "labelled_posts"):
        with open(
            input_dir / "labelled" / f"{post['data_set']}.csv",
            "a",
            newline="",
            encoding="utf-8",
        ) as file:
            fields = [
                post[name]
                for name in (
                    "polarity",
                    "post_id",
                    "posted",
                    "search_term",
                    "screen_name",
                    "status",
                )
            ]
            csv.writer(file, lineterminator="\n").writerow(fields)
    lines = [
        row["payload"].strip()
        for row in read_table_rows(sample_dir, "raw_posts")
        if row["payload"]
    ]
    write(root / "drop" / "received.txt", "\n".join(lines))
    return root


@pytest.fixture(scope="module")
def run(spark, home):
    def run_command(*args):
        return cli.run(
            spark,
            [*map(str, args), "--settings", str(home / "settings.toml"), "--show", "0"],
        )

    return run_command


@pytest.fixture(scope="module")
def reports(run):
    """Run the example jobs in config file order and return their reports by job name."""
    jobs = [
        name
        for name, value in tomllib.loads(EXAMPLE_CONFIG_PATH.read_text()).items()
        if isinstance(value, dict)
    ]
    return {
        name: run(name) if name.startswith("train") else run(name, "--once")
        for name in jobs
    }


@pytest.fixture(scope="module")
def payloads(spark, home, reports):
    def read_payloads(topic):
        messages_df = (
            open_topic(spark, str(home / "topics" / topic)).read().orderBy("msg_offset")
        )
        return [message["payload"] for message in collect_rows(messages_df)]

    return read_payloads


def test_collector_forwards_tracked_posts_in_order(payloads, sample_dir):
    tracked = run_duckdb_query(
        sample_dir, f"FROM ({intake_sql.COLLECT_TRACKED_POSTS}) ORDER BY msg_offset"
    )
    assert payloads("raw") == [row["payload"].strip() for row in tracked]


def test_models_trained_from_text_files_meet_accuracy_thresholds(reports):
    assert reports["train-bayes"].first().accuracy_pct > 55
    assert reports["train-reviews"].first().accuracy_pct > 83


def test_both_channels_emit_same_json_keys(payloads):
    keys = [
        "id",
        "name",
        "text",
        "nlpPolarity",
        "nbPolarity",
        "dlPolarity",
        "latitude",
        "longitude",
        "image",
        "date",
    ]
    for channel, id_pattern in {"sentiment": r"\d+", "deep": r"dl4j\d+"}.items():
        documents = list(map(json.loads, payloads(channel)))
        assert {tuple(document) for document in documents} == {tuple(keys)}
        assert any(
            re.fullmatch(id_pattern, document["id"] or "") for document in documents
        )


def test_topic_payloads_match_expected_formats(payloads):
    patterns = {
        "result": r"\w+¦.*¦(-1|0|1)¦(-1|0|1)¦0¦[-.\dE]+¦[-.\dE]+¦[^¦]*¦\w{3} \w{3} \d\d [:\d]{8} \+0000 \d{4}",
        "located": r"\w+\|.*\|(-1|0|1)\|[-.\dE]+\|[-.\dE]+",
        "geo": r"[-.\dE]+\|[-.\dE]+\|\d{13}",
        "lang": r'\{("\w\w":\d+,?)+\}',
        "fans": r"\d+(\|\d+){7}",
    }
    for topic, pattern in patterns.items():
        lines = payloads(topic)
        assert lines and all(
            re.fullmatch(pattern, line, re.DOTALL) for line in lines
        ), topic


def test_dashboard_totals_reconcile_with_topic_counts(spark, home, reports, payloads):
    counts = {
        topic: len(payloads(topic))
        for topic in ("raw", "result", "geo", "lang", "fans", "sentiment", "deep")
    }
    invalid_df = spark.read.parquet(
        str(home / "jobs" / "relay" / "invalid"), recursiveFileLookup=True
    )
    assert counts["result"] == counts["sentiment"] + invalid_df.count()
    comment_counts = Counter(
        row["method_name"] for row in collect_rows(reports["comment-wall"])
    )
    assert comment_counts == {
        "nlp": counts["sentiment"],
        "nb": counts["sentiment"],
        "dl": counts["deep"],
    }
    assert (
        reports["trend"].selectExpr("max(dl_positive + dl_negative)").first()[0]
        == counts["deep"]
    )
    assert (
        reports["geo-density"].selectExpr("sum(post_count)").first()[0] == counts["geo"]
    )
    assert (
        reports["language-chart"].selectExpr("sum(skipped + 1)").first()[0]
        == counts["lang"]
    )
    assert (
        dict(
            reports["topic-monitor"].groupBy("topic").sum("message_count").collect()
        ).items()
        < counts.items()
    )


def test_chain_trains_scores_relays_and_writes_dead_letters(
    spark, run, sample_dir, tmp_path
):
    table_args = [
        "--source",
        table_path(sample_dir, "raw_posts"),
        "--labelled",
        table_path(sample_dir, "labelled_posts"),
    ]
    topic_args = [
        "--result-topic",
        tmp_path / "result",
        "--target",
        tmp_path / "sentiment",
    ]
    counters_df = run(
        "chain",
        *table_args,
        *topic_args,
        "--bayes-model",
        tmp_path / "model",
        "--output",
        tmp_path,
        "--once",
    )
    assert_same_rows(
        collect_rows(counters_df),
        run_duckdb_query(sample_dir, scoring_sql.TOPIC_TO_DASHBOARD_JOB),
    )
    dead_letters_df = spark.read.parquet(
        str(tmp_path / "scoring" / "unreadable"), recursiveFileLookup=True
    )
    assert_same_rows(
        collect_rows(dead_letters_df),
        run_duckdb_query(sample_dir, intake_sql.POST_DEAD_LETTERS),
    )


def test_streaming_job_stops_at_time_limit_and_resumes(
    spark, run, sample_dir, tmp_path
):
    job_args = [
        "latest-scores",
        "--stored",
        "--source",
        table_path(sample_dir, "feed_records"),
        "--output",
        tmp_path,
    ]
    run(*job_args, "--batch-seconds", 1, "--run-minutes", 0.01)
    assert not spark.streams.active
    assert_same_rows(
        collect_rows(run(*job_args, "--once")),
        run_duckdb_query(sample_dir, dashboard_sql.STREAM_SCORE_UPSERT),
    )


def test_collector_supports_custom_keywords_and_line_flattening(spark, run, tmp_path):
    # Synthetic test messages.
    write(
        tmp_path / "drop" / "lines.txt",
        '{"text": "C++\\nor\\\\n"}\n{"text": "oscar"}\n',
    )
    run(
        "receive",
        "--source",
        tmp_path / "drop",
        "--target",
        tmp_path / "in",
        "--output",
        tmp_path / "one",
        "--once",
    )
    path_args = [
        "--source",
        tmp_path / "in",
        "--target",
        tmp_path / "raw",
        "--output",
        tmp_path / "two",
    ]
    (matched_row,) = run(
        "collect", *path_args, "--keywords", "c++, rust", "--flatten-lines", "--once"
    ).collect()
    assert (matched_row.keywords, json.loads(matched_row.payload)["text"]) == (
        ["c++"],
        "C++ or\\n",
    )


def test_counts_rejected_messages_and_writes_only_valid_batches(
    spark, run, sample_dir, tmp_path
):
    options = ["--messages", table_path(sample_dir, "raw_posts"), "--output", tmp_path]
    reason_counts = Counter(
        row["reason"]
        for row in run_duckdb_query(sample_dir, intake_sql.POST_DEAD_LETTERS)
    )
    assert dict(run("quarantine", *options).collect()) == reason_counts
    valid_batches_df = (
        run("strict-batches", *options)
        .filter("accepted")
        .select("batch_start", "message_count")
    )
    written_counts_df = (
        VersionedOutput(Location(spark, str(tmp_path / "accepted")))
        .read()
        .groupBy("batch_start")
        .count()
    )
    assert dict(written_counts_df.collect()) == dict(valid_batches_df.collect())


def test_exports_dashboard_lookup_and_map_tables(spark, run, sample_dir, tmp_path):
    record_args = ["--records", table_path(sample_dir, "feed_records")]
    detail = run(
        "record-details", *record_args, "--output", tmp_path / "details"
    ).first()
    assert look_up_record(
        Location(spark, str(tmp_path / "details")), detail.record_id
    ).collect() == [detail]
    cell = run("sentiment-map", *record_args, "--output", tmp_path / "map").first()
    assert cell.point == [cell.longitude, cell.latitude, cell.mood_index]


# Commands to run in order, with table paths as {placeholders}. The last command in each sequence must return rows.
COMMAND_SEQUENCES = {
    "sentence model": [
        "train-sentences --sentence-model {out}/model",
        "interval-mood --stored --source {posts} --sentence-model {out}/model --output {out} --once",
    ],
    "recurrent model": [
        "train-reviews --recurrent --seed 1 --reviews {review_files} --review-model {out}/network --output {out}",
        "train-bayes --bayes-model {out}/bayes --output {out}/report",
        "merge-bayes --lines {label_csv_lines} --bayes-model {out}/bayes --output {out}",
        "rescore --posts {posts} --bayes-model {out}/bayes --review-model {out}/network --output {out}/scores",
    ],
    "pre-trained model": [
        "score-sentences --posts {posts} --tree-model {tables} --output {out}/sentences",
        "interval-mood --stored --source {posts} --tree-model {tables} --output {out} --once",
    ],
    "raw archive": [
        "archive --source {raw_posts} --output {out}/job --once",
        "read-archive --archive-folder {out}/job --fields fans=user.followers_count:int,client=source --output {out}",
    ],
    "chart-table": [
        "chart-table --table {chart_points} --x x --y y --method logarithmic --output {out}"
    ],
    "term-vectors": ["term-vectors --posts {posts} --output {out}"],
    "hot-spots": ["hot-spots --posts {posts} --bisecting --clusters 3 --output {out}"],
    "load-labelled": ["load-labelled --lines {label_csv_lines} --output {out}"],
    "load-reviews": ["load-reviews --reviews {review_files} --output {out}"],
    **{
        job: [f"{job} --source {{raw_posts}} --batch-size 2 --output {{out}} --once"]
        for job in ("first-deliveries", "frequent-terms")
    },
    **{
        job: [f"{job} --stored --source {{feed_records}} --output {{out}} --once"]
        for job in ("rate-cap", "buffer-shedding", "channel-join")
    },
}


@pytest.mark.parametrize("name", COMMAND_SEQUENCES)
def test_command_sequence_returns_rows(run, awkward_dir, tmp_path_factory, ahead, name):
    def run_sequence(name):
        paths = {table: table_path(awkward_dir, table) for table in SCHEMAS}
        paths |= {"tables": awkward_dir, "out": tmp_path_factory.mktemp("out")}
        reports = [
            run(*(arg.format(**paths) for arg in command.split()))
            for command in COMMAND_SEQUENCES[name]
        ]
        return reports[-1].count()

    assert ahead(run_sequence) > 0


TOPIC_OUTPUT_COMMANDS = ["score-located", "language-mood"]
TABLE_OUTPUT_COMMANDS = [
    "interval-mood",
    "frequent-terms",
    "posting-languages",
    "author-profiles",
    "first-deliveries",
]


@pytest.mark.parametrize("name", TOPIC_OUTPUT_COMMANDS + TABLE_OUTPUT_COMMANDS)
def test_post_jobs_dead_letter_all_non_post_messages(
    spark, run, sample_dir, tmp_path_factory, ahead, name
):
    def collect_dead_letters(name):
        output_dir = tmp_path_factory.mktemp("out")
        target_args = (
            ["--target", output_dir / "target"] if name in TOPIC_OUTPUT_COMMANDS else []
        )
        assert run(
            name,
            "--source",
            table_path(sample_dir, "raw_posts"),
            *target_args,
            "--output",
            output_dir,
            "--once",
        ).count()
        return collect_rows(
            spark.read.parquet(str(output_dir / "unreadable"), recursiveFileLookup=True)
        )

    assert_same_rows(
        ahead(collect_dead_letters),
        run_duckdb_query(sample_dir, intake_sql.POST_DEAD_LETTERS),
    )


def test_archive_stores_all_raw_messages_unchanged(reports, payloads):
    assert [
        row.payload for row in reports["archive"].orderBy("msg_offset").collect()
    ] == payloads("raw")


def test_query_command_lists_runs_and_saves_queries(
    spark, run, sample_dir, tmp_path, capsys
):
    run("query")
    assert "language_totals" in capsys.readouterr().out
    run(
        "query",
        "--name",
        "follower_level_totals",
        "--data",
        sample_dir,
        "--output",
        tmp_path,
    )
    assert VersionedOutput(Location(spark, str(tmp_path))).read().count() == 8
    with pytest.raises(SettingsError, match="no query"):
        run("query", "--name", "unheard_of")


def test_settings_precedence_is_cli_then_job_section_then_top_level(tmp_path):
    write(
        tmp_path / "own.toml",
        'source = "top"\ntarget = "top"\noutput = "top"\n[relay]\ntarget = "own"\nonce = true',
    )
    settings = parse_settings(
        cli.COMMANDS,
        ["relay", "--settings", str(tmp_path / "own.toml"), "--output", "given"],
    )
    assert (settings.source, settings.target, settings.output, settings.once) == (
        "top",
        "own",
        "given",
        True,
    )
    assert (settings.batch_seconds, settings.run_minutes) == (15, 60)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ('sourse = "a"', "unknown settings"),
        ('[relay]\nkeywords = "a"', "relay.keywords"),
        ('source = "a"', "required: --output, --target"),
        (
            'source = "a"\ntarget = "b"\noutput = "c"\nbatch-seconds = 0',
            "--batch-seconds",
        ),
    ],
)
def test_rejects_invalid_settings_before_spark_starts(
    tmp_path, capsys, content, complaint
):
    write(tmp_path / "own.toml", content)
    with pytest.raises(SystemExit):
        cli.main(["relay", "--settings", str(tmp_path / "own.toml")])
    assert complaint in capsys.readouterr().err
