"""Shared DuckDB SQL fragments for the reference queries.

The logic is deliberately reimplemented here: nothing is imported from the code under test.
Functions ending in ``_ctes`` return CTE definitions for a ``WITH`` clause; the others return expressions.
"""

SPACE = r"[ \t\n\v\f\r]"
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
ENGLISH = "lang = 'en' AND author.lang = 'en'"
DEDUPLICATED_POSTS = "(SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY msg_offset) = 1)"
FOLLOWER_LEVELS = "['200', '800', '2k', '5k', '20k', '100k', '1kk', '1kk+']"
VALID_EXAMPLE_FILTER = "polarity IN (0, 2, 4) AND status IS NOT NULL"


def utc(timestamp: str) -> str:
    """Convert a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def floor_time(timestamp: str, seconds: int) -> str:
    """Round a timestamp down to a multiple of ``seconds``."""
    return f"make_timestamp(floor(epoch_us({timestamp}) / {seconds}e6)::BIGINT * {seconds} * 1000000)"


def parse_date_text(text: str) -> str:
    """Parse a date string into a timestamp, or null if it is invalid."""
    pattern = r"[A-Za-z]{3} [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4}"
    timestamp = f"try_strptime({text}[5:], '%b %d %H:%M:%S %z %Y')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {timestamp} END"


def number(text: str) -> str:
    """Parse a string into a finite double, or null if it is invalid."""
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER}') AND isfinite({value}) THEN {value} END"


def is_json_object(text: str) -> str:
    """Check whether the text is a single valid JSON object."""
    return f"coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END, false)"


def is_finite_vector(vector: str, dimension: int) -> str:
    """Check whether the list has exactly ``dimension`` values, all finite."""
    return f"len({vector}) = {dimension} AND len(list_filter({vector}, lambda v: isfinite(v))) = {dimension}"


def lang_group(lang: str = "lang") -> str:
    """Map a language code to its language group."""
    return f"""CASE WHEN {lang}[:2] IN ('zh', 'en', 'ja', 'es', 'pt', 'ar', 'fr', 'ko') THEN {lang}[:2]
        WHEN {lang}[:2] = 'jp' THEN 'ja' WHEN {lang}[:2] = 'sp' THEN 'es' WHEN {lang}[:2] = 'po' THEN 'pt'
        WHEN {lang} IS NOT NULL THEN 'ot' END"""


def level_no(followers: str = "author.followers_count") -> str:
    """Map a follower count to its bucket number, from 1 to 8."""
    exceeded = (
        f"({followers} > {bound})::INT"
        for bound in (200, 800, 2000, 5000, 20000, 100000, 1000000)
    )
    return f"(1 + {' + '.join(exceeded)})"


def keywords(text: str) -> str:
    """List the tracked keywords found in the text."""
    lowered = (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"list_filter(['avengers', 'football', 'oscar'], lambda k: contains({lowered}, k))"


def majority(a: str, b: str, c: str) -> str:
    """Return the majority vote of three values, or null if no two agree."""
    return f"CASE WHEN {a} IN ({b}, {c}) THEN {a} WHEN {b} = {c} THEN {b} END"


def _json_numbers(values: str) -> str:
    is_number = "json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return (
        f"list_transform({values}, lambda v: CASE WHEN {is_number} THEN v::DOUBLE END)"
    )


PARSED_CTES = f"""
documents AS (SELECT *, CASE WHEN {is_json_object("payload")} THEN payload::JSON END AS doc FROM raw_posts),
messages AS (
    SELECT msg_offset, arrived_at, payload, doc,
        TRY_CAST(doc->>'$.id' AS BIGINT) AS post_id,
        {parse_date_text("(doc->>'$.created_at')")} AS created_at,
        doc->>'$.text' AS text,
        doc->>'$.lang' AS lang,
        json_type(doc, '$.user') = 'OBJECT' AS has_user,
        doc->>'$.user.screen_name' AS screen_name,
        doc->>'$.user.lang' AS author_lang,
        TRY_CAST(doc->>'$.user.followers_count' AS INT) AS followers_count,
        doc->>'$.user.profile_image_url' AS image,
        {_json_numbers("json_extract(doc, '$.coordinates.coordinates[*]')")} AS point,
        list_transform(json_extract(doc, '$.place.bounding_box.coordinates[0][*]'),
            lambda corner: {_json_numbers("json_extract(corner, '$[*]')")}) AS ring
    FROM documents),
parsed AS (
    SELECT *, CASE WHEN point[2] IS NOT NULL THEN point[1] END AS longitude,
        CASE WHEN point[1] IS NOT NULL THEN point[2] END AS latitude
    FROM messages WHERE text IS NOT NULL AND created_at IS NOT NULL)"""

REVIEWS_CTES = """
reviews AS (
    SELECT file_path, split_part(file_path, '/', 2) AS data_set,
        CASE split_part(file_path, '/', 3) WHEN 'pos' THEN 1 ELSE -1 END AS label, body
    FROM review_files WHERE regexp_full_match(file_path, 'corpus/(train|test)/(pos|neg)/[^/]+'))"""


def location_ctes(source: str, point: str, ring: str) -> str:
    """Build the ``located`` CTE: source rows with a valid point or a valid first bounding-box ring."""
    return f"""
    located AS (
        SELECT msg_offset,
            CASE WHEN isfinite(p[1]) AND isfinite(p[2]) THEN 'point' WHEN len(r) > 0
                AND len(list_filter(r, lambda c: isfinite(c[1]) AND isfinite(c[2]))) = len(r) THEN 'box' END AS origin,
            CASE origin WHEN 'point' THEN p[2] ELSE list_avg(list_transform(r, lambda c: c[2])) END AS latitude,
            CASE origin WHEN 'point' THEN p[1] ELSE list_avg(list_transform(r, lambda c: c[1])) END AS longitude,
            floor(epoch_us(created_at) / 1000)::BIGINT AS epoch_ms
        FROM (SELECT msg_offset, created_at, {point} AS p, {ring} AS r FROM {source}) WHERE origin IS NOT NULL)"""


def window_members(source_query: str, partition_key: str = "NULL") -> str:
    """Build a subquery that emits each row once per complete sliding count window containing it."""
    return f"""(
        SELECT * FROM (
            SELECT *, unnest([n // 80, n // 80 + 1, n // 80 + 2]) AS window_no FROM (
                SELECT *, row_number() OVER (PARTITION BY {partition_key} ORDER BY msg_offset) AS n,
                    count(*) OVER (PARTITION BY {partition_key}) AS total FROM ({source_query})))
        WHERE n BETWEEN 80 * window_no - 99 AND 80 * window_no AND 80 * window_no <= total)"""


def tokens_ctes(cte_name: str, source_query: str) -> str:
    """Build a CTE that adds ``tokens`` to a query by tokenizing its ``text`` column."""
    cleaned = "lower(text)"
    url_body = r"[\w/%.-]+"
    noise_patterns = (
        r"\n",
        f"rt{SPACE}+",
        rf"{SPACE}+@\w+",
        r"@\w+",
        rf"{SPACE}+#\w+",
        r"#\w+",
    )
    url_suffixes = (
        f"://{url_body}",
        f"://{url_body}{SPACE}+",
        f"//{url_body}{SPACE}+",
        f"//{url_body}",
    )
    for pattern in (
        *noise_patterns,
        *(f"(https?|htt){suffix}" for suffix in url_suffixes),
    ):
        cleaned = f"regexp_replace({cleaned}, '{pattern}', '', 'g')"
    return rf"""
    {cte_name} AS (
        SELECT t.*, list_filter(regexp_split_to_array({cleaned}, '\W+'),
            lambda w: regexp_full_match(w, '[a-z]+') AND NOT list_contains(stopped, w)) AS tokens
        FROM ({source_query}) t, (SELECT coalesce(list(word), []) AS stopped FROM stop_words))"""


def sentence_ctes(source_query: str) -> str:
    """Build the sentence-scoring CTEs for a query with ``id`` and ``text`` columns.

    ``sentences`` has one row per sentence; ``judged`` adds the length-weighted and
    longest-sentence polarities to each input row.
    """

    def to_polarity(score: str) -> str:
        return f"CASE WHEN {score} >= 3 THEN 1 WHEN {score} > 0 AND {score} < 2 THEN -1 ELSE 0 END"

    return rf"""
    to_judge AS ({source_query}),
    cut AS (
        SELECT id, list_filter(list_transform(
            string_split(regexp_replace(text, '([.!?]){SPACE}+', '\1' || chr(1114111), 'g'), chr(1114111)),
            lambda s: regexp_replace(s, '^{SPACE}+|{SPACE}+$', '', 'g')), lambda s: s <> '') AS pieces
        FROM to_judge),
    numbered AS (SELECT id, generate_subscripts(pieces, 1)::INT AS sentence_no, unnest(pieces) AS sentence FROM cut),
    word_sums AS (
        SELECT id, sentence_no, sum(score) AS total
        FROM (SELECT id, sentence_no, lower(unnest(regexp_extract_all(sentence, '[A-Za-z]+'))) AS word FROM numbered)
        JOIN word_scores USING (word) GROUP BY ALL),
    sentences AS (
        SELECT id, sentence_no, sentence, length(sentence)::INT AS char_count,
            least(4, greatest(0, 2 + coalesce(total, 0)))::INT AS sentence_class
        FROM numbered LEFT JOIN word_sums USING (id, sentence_no)),
    judged AS (
        SELECT *, {to_polarity("mean_class")} AS weighted, {to_polarity("longest_class")} AS longest
        FROM to_judge LEFT JOIN (
            SELECT id, count(*)::INT AS sentence_count,
                sum(sentence_class * char_count) / sum(char_count) AS mean_class,
                first(sentence_no ORDER BY char_count DESC, sentence_no) AS longest_no,
                first(sentence_class ORDER BY char_count DESC, sentence_no) AS longest_class
            FROM sentences GROUP BY id) USING (id))"""


def bayes_model_ctes(examples: str = "training") -> str:
    """Build the ``labels`` (label totals) and ``uses`` (token counts) CTEs from ``polarity`` and ``tokens``."""
    return f"""
    labels AS (
        SELECT polarity AS label, count(*) AS label_rows, sum(len(tokens))::BIGINT AS label_tokens,
            ln((count(*) + 1) / (sum(count(*)) OVER () + count(*) OVER ())) AS log_prior
        FROM {examples} GROUP BY polarity),
    uses AS (
        SELECT label, token, count(*) AS occurrences
        FROM (SELECT polarity AS label, unnest(tokens) AS token FROM {examples}) GROUP BY ALL)"""


TRAINING_CTES = tokens_ctes(
    "training",
    f"SELECT *, status AS text FROM labelled_posts WHERE data_set = 'train' AND {VALID_EXAMPLE_FILTER}",
)


def bayes_prediction_ctes(source_query: str) -> str:
    """Build the ``verdicts`` CTE: the predicted ``label`` and ``log_score`` for a query with ``id`` and ``text``."""
    return f"""{TRAINING_CTES}, {bayes_model_ctes()}, {tokens_ctes("to_score", source_query)},
    scores AS (
        SELECT id, label, log_prior + coalesce(sum(ln((coalesce(occurrences, 0) + 1) / (label_tokens + 1048576)))
            FILTER (token IS NOT NULL), 0) AS log_score
        FROM (SELECT id, labels.*, unnest(list_append(tokens, NULL)) AS token FROM to_score, labels)
        LEFT JOIN uses USING (label, token) GROUP BY id, label, log_prior),
    verdicts AS (
        SELECT id, min(label) AS label, arg_min(log_score, label) AS log_score
        FROM (FROM scores QUALIFY log_score >= max(log_score) OVER (PARTITION BY id) - 1e-9) GROUP BY id)"""
