"""Small synthetic corpora for tests."""

import random

SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "aa",
    "ab",
    "a" * 3_000,
    "ab" * 2_000,
    " " * 100 + "x" + " " * 35,
    "tab\tand\r\nline\x0b\x0cends \x00 nul",
    "no break  em 　wide sep \x85next \x1cfile",
    "😍👩‍👩‍👧 汉字没有空格 Ünïcödé İSTANBUL ß ſ",
    "it's we'll THEY'RE 3.14 12345 ...!!! <|endoftext|> <s> </s> <unk> <0x41>",
]

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = """row row_id row_hash score label line line_no lines dropped n_lines words word gram sketch digest
    size class_id n_links item_id found hits ids n_tokens host paths vote count family _salt a.b c`d""".split()


def prose(n_words, seed, vocabulary=5_000):
    """Generate text from synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(_make_word(int(vocabulary ** rng.random())) for _ in range(n_words))


def _make_word(word_id):
    return "".join(
        ["ka", "lo", "mi", "ner", "po", "ru", "sa", "til", "ve", "zo"][int(digit)]
        for digit in str(word_id)
    )


def replace_every_nth_word(text, every, seed):
    """Replace every nth word with a random token, starting at a random offset."""
    rng = random.Random(seed)
    offset = rng.randrange(every)
    return " ".join(
        f"x{rng.getrandbits(30)}" if index % every == offset else word
        for index, word in enumerate(text.split())
    )


def documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)))


def table(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def make_edge_case_rows(text):
    """Return edge-case and very long texts, plus ``text`` in duplicate rows and with null and conflicting IDs."""
    edge_case_rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(60_000, seed=-1)], start=100)
    )
    return [
        *edge_case_rows,
        (-1, text),
        (-1, text),
        (None, text),
        (None, None),
        (2**62, text),
        (2**62, "another text"),
    ]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def to_sorted_tuples(df_or_rows, *columns):
    """Return the rows of a DataFrame or list as tuples in deterministic order."""
    rows = (
        df_or_rows
        if isinstance(df_or_rows, list)
        else df_or_rows.select(*columns or "*").collect()
    )
    return sorted(map(tuple, rows), key=repr)


def collect_by_id(df, column):
    return {row.doc_id: row[column] for row in df.collect()}
