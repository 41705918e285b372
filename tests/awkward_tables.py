"""Edge-case versions of the smallest sample tables that still conform to their schemas.

All added rows are synthetic, including deliberately malformed messages. Tables also get nulls in
nullable columns and a hot key covering a third of their rows, and are shuffled across several files.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from moodline.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
DATE = "Sat Mar 09 20:17:31 +0800 2024"
BASE_TIMESTAMP = datetime(2024, 3, 9, 21, 0, tzinfo=UTC)

# Non-nullable columns by table. The first column is the table's unique key.
NON_NULL_COLUMNS = {
    "posts": ("msg_offset", "arrived_at", "post_id"),
    "raw_posts": ("msg_offset", "arrived_at"),
    "scored_lines": ("msg_offset", "arrived_at"),
    "feed_records": ("msg_offset", "arrived_at", "channel"),
    "stat_messages": ("msg_offset", "arrived_at", "topic"),
    "label_csv_lines": ("line_id", "csv_line"),
    "chart_points": ("point_id", "series_id"),
    "embeddings": ("vec_id",),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\r\n\x0b\f",
    "\u00a0",
    "...",
    '"',
    '""',
    "\\",
    "\\N",
    "null",
    "#bart",
    ' "bart"\t\\"bald\\" ',
    "bart\rbald\r",
    "bart.\r\nbald!\x0bbart?\u00a0bald. ",
    "start now RT @a_1: bart@b #c htt//x.y  z https://s.example/a?b=bald http//q",
    "bárt bart_1 BART9 Bald's \u212aelvin",
    "OsCaRs #FOOTBALL o\u017fcar",
    "bart ¦1¦1¦0¦2.5¦3.5¦x¦y",
    "a ¦ b | c",
    "😍" * 49,
    "😍" * 50,
    "😍😍😍😍",
    "bald bald. bart bart.",
    "bald bald bald.",
    "bart bald. " * 3_000,
]

EDGE_CASE_POINTS = [
    [],
    [1.0],
    [0.0, 0.0],
    [-1.0, -1.0],
    [NAN, 1.0],
    [1.0, INF],
    [None, 2.0],
    [200.5, -95.25, None],
    None,
]
EDGE_CASE_RINGS = [
    [],
    [[]],
    [None],
    [[None]],
    [[[1.0]]],
    [[[1.0, NAN], [2.0, 3.0]]],
    [[[1.0, 2.0]]],
    [[[0.0, 0.0], [0.0, 4.0], [2.0, 4.0], [2.0, 0.0], [0.0, 0.0]], [[9.0]]],
]


def _make_posts(template):
    author = {
        "screen_name": "made_up",
        "lang": "en",
        "followers_count": 5,
        "profile_image_url": None,
    }
    english_post = template | {
        "lang": "en",
        "author": author,
        "created_at": BASE_TIMESTAMP,
        "arrived_at": BASE_TIMESTAMP,
        "text": "bart",
    }
    geotagged_post = english_post | {"coordinates": {"coordinates": [1e-7, 2e7]}}
    follower_counts = [
        -1,
        0,
        200,
        201,
        800,
        801,
        2_000,
        5_000,
        20_000,
        100_000,
        1_000_000,
        1_000_001,
        None,
    ]
    delays = [
        timedelta(minutes=10),
        timedelta(minutes=10, microseconds=1),
        timedelta(-400),
        timedelta(25_000),
    ]
    rows = [
        *(
            geotagged_post
            | {"text": text, "author": author | {"screen_name": text[:20]}}
            for text in EDGE_CASE_TEXTS
        ),
        *(
            english_post | {"lang": lang}
            for lang in ("", "e", "EN", " en", "en-gb", "jp", "spa", "po", "日本語")
        ),
        *(
            english_post | {"author": author | {"followers_count": count}}
            for count in follower_counts
        ),
        *(
            english_post | {"coordinates": {"coordinates": point}, "place": None}
            for point in EDGE_CASE_POINTS
        ),
        *(
            english_post
            | {"coordinates": None, "place": {"bounding_box": {"coordinates": rings}}}
            for rings in EDGE_CASE_RINGS
        ),
        *(english_post | {"created_at": BASE_TIMESTAMP - delay} for delay in delays),
    ]
    return [row | {"post_id": index} for index, row in enumerate(rows)]


def _make_raw_posts(template):
    user = {"screen_name": "made_up", "lang": "en", "followers_count": 7}
    post = {
        "id": 2**63 - 1,
        "created_at": DATE,
        "text": "Oscar bart",
        "lang": "en",
        "user": user,
    }
    post_json = json.dumps(post)
    dates = [
        "Mon Feb 29 23:59:59 -0330 2024",
        "Thu Feb 30 10:00:00 +0000 2024",
        "Sat Mar 09 24:00:00 +0000 2024",
    ]
    documents = [
        *(
            post | {"text": text, "id": index}
            for index, text in enumerate([*EDGE_CASE_TEXTS, None])
        ),
        *(
            post | {"created_at": date}
            for date in [*dates, DATE + "\n", DATE[:-1], 5, None]
        ),
        *(post | {"id": value} for value in (None, "x", 2**63, -5, [1])),
        *(
            post | {"user": value}
            for value in (None, {}, 5, "x", [user], user | {"followers_count": 2**31})
        ),
        *(
            post | {"coordinates": {"coordinates": p}}
            for p in ([1, 2], ["1", 2], [1, 2, "x"], [1], [[1], 2], None)
        ),
        *(
            post | {"place": {"bounding_box": {"coordinates": r}}}
            for r in ([[[1, 2], [3, 5]]], [[[1, "2"]]], [[]], 3)
        ),
        {
            "limit": {"track": 1},
            "deep": [[{"a": [True, None, -1.5e3, 'x": 1']}]],
            "Text": "oscar",
        },
        {"reposted_status": post},
        {},
    ]
    malformed_payloads = [
        post_json + "x",
        post_json + post_json,
        f"{post_json},{post_json}",
        post_json + "]",
        post_json[:-1],
        f"[{post_json}]",
        "\x0b" + post_json,
    ]
    edge_case_payloads = [
        f" \r\n{post_json}\t",
        post_json.replace('"', "'"),
        post_json.replace("O", "\\u004f"),
        "null",
        "7",
        '"x"',
        "",
        " ",
    ]
    return [
        template | {"payload": payload}
        for payload in [
            *map(json.dumps, documents),
            *malformed_payloads,
            *edge_case_payloads,
        ]
    ]


def _make_scored_lines(template):
    fields = ["1", "made_up", "text", "1", "-1", "0", "1.5", "-1.0", "link", DATE]
    overrides = [
        (0, ""),
        (1, "null"),
        (2, ' "a\\b"\r\n'),
        (3, "+7"),
        (3, "1.0"),
        (4, " 1"),
    ]
    overrides += [
        (5, "2147483648"),
        (5, "1\n"),
        (5, "-2147483648"),
        (6, "NaN"),
        (6, "1e999"),
    ]
    overrides += [(7, "1E-2"), (7, "3d"), (7, "5."), (9, ""), (9, "d¦more")]
    lines = [
        "¦".join([*fields[:index], value, *fields[index + 1 :]])
        for index, value in overrides
    ]
    return [
        template | {"payload": line}
        for line in [*lines, "¦".join(fields[:9]), "¦" * 9, ""]
    ]


def _make_feed_records(template):
    base_record = template | {
        "channel": "sentiment",
        "arrived_at": BASE_TIMESTAMP,
        "nlp_polarity": 1,
        "nb_polarity": 0,
    }
    deep_record = base_record | {"channel": "deep", "dl_polarity": -1, "image": "dl4j"}
    time_offsets = [
        timedelta(seconds=60),
        timedelta(seconds=-60),
        timedelta(seconds=60, microseconds=1),
    ]
    coordinates = [
        (-1.0, 5.0),
        (-0.5, -0.5),
        (90.0, -180.0),
        (90.5, 0.0),
        (NAN, 1.0),
        (1.0, INF),
    ]
    return [
        *(
            base_record | {"record_id": record_id}
            for record_id in ("7", "7", "", "dl4j8", None)
        ),
        *(
            deep_record | {"record_id": record_id}
            for record_id in ("7", "dl4j", "dl4jdl4j8", "DL4J7", None)
        ),
        *(
            deep_record | {"record_id": "dl4j7", "arrived_at": BASE_TIMESTAMP + offset}
            for offset in time_offsets
        ),
        *(
            base_record | {"text": text, "record_id": f"t{index}"}
            for index, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            base_record | {"latitude": latitude, "longitude": longitude}
            for latitude, longitude in coordinates
        ),
        *(
            base_record
            | {"channel": "other", "record_id": f"o{index}", "posted": "soon"}
            for index in range(30)
        ),
    ]


def _make_stat_messages(template):
    valid_payloads = ["{}", ' { "en" : -3 , "EN":2,"\\u0066r":4 } ']
    payloads_by_topic = {
        "lang": [
            *valid_payloads,
            '{"en":1.0}',
            '{"en":null}',
            '{"en":1}x',
            '{"en":01}',
            "[]",
        ],
        "fans": [
            "999999999|" * 7 + "999999999",
            "1|2|3|4|5|6|7|8\n",
            "1|2|3|4|5|6|7|1234567890",
            "-1|2|3|4|5|6|7|8",
        ],
        "geo": [
            "-1|-1|0",
            "9e1|-18E1|9999999999999",
            "90.01|0|5",
            "1|2|12345678901234",
            "1|2|-3",
            " 1|2|3",
            "1|2|3|",
        ],
    }
    messages = [
        (topic, payload)
        for topic, payloads in payloads_by_topic.items()
        for payload in payloads
    ] + [("raw", "é")]
    return [
        template
        | {
            "topic": topic,
            "payload": payload,
            "arrived_at": BASE_TIMESTAMP + timedelta(seconds=3 * index),
        }
        for index, (topic, payload) in enumerate(messages)
    ]


def _make_label_csv_lines(template):
    text_fields = [
        '"a ""b"", c\\"',
        '""""',
        '"line\nbreak"',
        " bart ",
        '""',
        "",
        '"open',
        'a"b',
        '"a"b',
        "a,b",
        "bald\n",
    ]
    lines = [
        *(f'4,"12",,"",name,{text_field}' for text_field in text_fields),
        f'0,1,,,,"{"bald "" " * 5_000}"',
    ]
    lines += [
        "04,1,d,q,n,t",
        "2,1234567890123456789,d,q,n,t",
        "2,-1,d,q,n,t",
        "0,1,d,q,t",
        "",
    ]
    return [template | {"csv_line": line} for line in lines]


def _make_chart_points(template):
    raw_values = [
        " 4.5 ",
        "+7",
        "1.2e+03",
        ".5",
        "5.",
        "-0",
        "\t1",
        "1\n",
        "1e999",
        "0x10",
        "1f",
        "٣",
        "--1",
        ".",
        "1e",
    ]
    series = {
        -1: [(str(x), value) for x, value in enumerate(raw_values)],
        -2: [("1", "2")],
        -3: [("0", "1"), ("-0.0", "2")],
        -4: [(str(x), "0.7") for x in range(7)],
        -5: [("1", "n/a"), ("2", None)],
        -6: [(str(x), f"{x / 10:.1f}") for x in range(-3, 8) for _ in range(9)],
        -7: [(str(1_700_000 + x), str(1_000_000_000 + x * x % 7)) for x in range(12)],
        -8: [
            (x, y)
            for x, y in zip(
                ["1", "1.001", "1.003", "9"], ["2", "2.5", "1.5", "3"], strict=True
            )
        ],
        -9: [(str(x % 3 + 1), "5") for x in range(20)] + [("2", "500")],
    }
    return [
        template | {"series_id": series_id, "x": x, "y": y}
        for series_id, points in series.items()
        for x, y in points
    ]


def _make_invalid_vectors(dim):
    return [
        [],
        [1.0] * (dim - 1),
        [1.0] * (dim + 1),
        *([1.0] * (dim - 1) + [invalid] for invalid in (None, NAN, -INF)),
    ]


def _make_embeddings(template):
    duplicate_embeddings = [
        template | {"embedding": [3.0] * 64, "label": label} for label in (-7, 99, None)
    ]
    return [
        *(template | {"embedding": vector} for vector in _make_invalid_vectors(64)),
        *duplicate_embeddings,
    ]


EXTRA_ROW_FACTORIES = {
    "posts": _make_posts,
    "raw_posts": _make_raw_posts,
    "scored_lines": _make_scored_lines,
    "feed_records": _make_feed_records,
    "stat_messages": _make_stat_messages,
    "label_csv_lines": _make_label_csv_lines,
    "chart_points": _make_chart_points,
    "embeddings": _make_embeddings,
}
SKEWED_COLUMNS = {
    "posts": "author_id",
    "raw_posts": "payload",
    "feed_records": "record_id",
    "chart_points": "series_id",
}


def _inject_nulls(row, non_null_columns, rng):
    def maybe_nullify(value):
        if rng.random() < 0.03:
            return None
        return (
            {name: maybe_nullify(nested) for name, nested in value.items()}
            if isinstance(value, dict)
            else value
        )

    return {
        name: value if name in non_null_columns else maybe_nullify(value)
        for name, value in row.items()
    }


def _make_numbered_table(table_name, rows, rng):
    key_column = NON_NULL_COLUMNS[table_name][0]
    template = rows[0]
    if skewed_column := SKEWED_COLUMNS.get(table_name):
        rows = [
            row | {skewed_column: template[skewed_column]} if index % 3 == 0 else row
            for index, row in enumerate(rows)
        ]
    # Use sparse positive and negative keys, since keys are not guaranteed to be dense.
    extra_rows = [
        row | {key_column: (index - 20) * 2**45 - 1}
        for index, row in enumerate(EXTRA_ROW_FACTORIES[table_name](template))
    ]
    return [
        _inject_nulls(row, NON_NULL_COLUMNS[table_name], rng) for row in rows
    ] + extra_rows


def _make_edge_case_rows(table_name, rows, rng):
    if table_name in NON_NULL_COLUMNS:
        return _make_numbered_table(table_name, rows, rng)
    if table_name == "labelled_posts":
        synthetic_rows = [
            rows[0]
            | {"status": text, "data_set": data_set, "polarity": 4, "post_id": -index}
            for index, text in enumerate(EDGE_CASE_TEXTS)
            for data_set in ("train", "test", "other")
        ]
        return [
            _inject_nulls(row, ["data_set"], rng) for row in rows + rows[:20]
        ] + synthetic_rows
    if table_name == "review_files":
        paths = [
            "corpus/train/pos/",
            "corpus/Train/pos/1",
            "corpus/test/neg/a/b",
            "x/corpus/test/neg/1",
            "corpus",
        ]
        paths += [
            "corpus/test/neg/😍",
            "corpus/test/neg/\uffee",
            "corpus/test/neg/a\nb",
            "corpus/train/pos/copy",
        ]
        bodies = [*EDGE_CASE_TEXTS, "broken0 broken3 BROKEN4 ÉTÉ (é1t2é);"]
        synthetic_rows = [
            {"file_path": f"corpus/test/pos/text{n}", "body": body}
            for n, body in enumerate(bodies)
        ]
        return rows + synthetic_rows + [rows[0] | {"file_path": path} for path in paths]
    if table_name == "word_vectors":
        invalid_rows = [
            {"word": f"broken{'x' * n}", "vec": vector}
            for n, vector in enumerate(_make_invalid_vectors(300))
        ]
        return [*rows, *invalid_rows, {"word": "été", "vec": rows[0]["vec"]}]
    if table_name.startswith("tree_"):
        return rows
    if table_name == "lineitem":
        quantity_price_pairs = [
            (None, 7.0),
            (7.0, None),
            (float("nan"), 250_000.0),
            (99.0, float("inf")),
            (-0.5, -3.0),
        ]
        return rows[:500] * 2 + [
            rows[0] | {"l_quantity": x, "l_extendedprice": y}
            for x, y in quantity_price_pairs
        ]
    if table_name == "stop_words":
        return [*rows, {"word": "it's"}, {"word": "BART"}, {"word": "bald\n"}]
    return [
        *rows,
        {"word": "o'x", "score": 2},
        {"word": "elvin", "score": 2**31 - 1},
        {"word": "now", "score": 0},
    ]


def write_edge_case_tables(source_dir, target_dir):
    """Write an edge-case version of each table in ``source_dir`` as a directory of three Parquet files."""
    rng = random.Random(7)
    for table_name in SCHEMAS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = _make_edge_case_rows(table_name, table.to_pylist(), rng)
        rng.shuffle(rows)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target_dir)


def write_empty_tables(source_dir, target_dir):
    """Write an empty copy of each table in ``source_dir``, preserving its schema."""
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(source_dir / f"{table_name}.parquet").empty_table(),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
