"""Main text extraction from web pages, using content paths learned per host.

Scoring a page in isolation is unreliable, for instance when a reader's comment is longer than the article.
Pages on the same host share a layout, so each page votes for the DOM path of its highest-scoring container.
Spark aggregates the votes per host, and a second pass extracts each page's text at the top-ranked paths.
"""

from __future__ import annotations

from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import map_texts, null_to_empty
from moodline.llm.html_pages import Element, Page, read_opening
from moodline.llm.segments import BoundedCache
from moodline.operators.lookup import lookup_join
from moodline.operators.ordering import top_n_per_key

# A host may have several layouts. A path needs at least MIN_VOTES votes and MIN_SHARE of the top path's votes.
MAX_PATHS = 8
MIN_VOTES = 2
MIN_SHARE = 0.2

_TAG_CACHE_SIZE = 20_000
_SCORE_KEY = attrgetter("score")


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each page.

    Whitespace and block boundaries are normalised to single spaces. ``paths`` may be a saved result
    of ``learn_host_paths``. A page that has no host, or matches none of its host's paths, falls back to
    its own highest-scoring container (the first on a tie). Null, empty or boilerplate-only HTML
    produces an empty string. Duplicate rows each cast a vote and produce an output row. Pages are
    never truncated, other columns are ignored, and empty input produces no rows.
    The HTML is shuffled only if the paths table is too large to broadcast.
    """
    paths = learn_host_paths(pages) if paths is None else paths
    joined = lookup_join(
        pages.select("page_id", "url", "html", _host().alias("host")),
        paths,
        ["host"],
        "left",
    )

    @F.arrow_udf("string")
    def extract(sources: pa.Array, host_paths: pa.Array) -> pa.Array:
        tag_cache = BoundedCache(read_opening, _TAG_CACHE_SIZE)
        texts = []
        for source, ranked_paths in zip(sources, host_paths.to_pylist(), strict=True):
            page = Page(source.as_py(), tag_cache)
            texts.append(
                page.text_of(
                    _select_content_elements(page.containers(), ranked_paths or [])
                )
            )
        return pa.array(texts, pa.string())

    return joined.select(
        "page_id",
        "url",
        extract.asNondeterministic()(null_to_empty("html"), "paths").alias("text"),
    )


def learn_host_paths(pages: DataFrame) -> DataFrame:
    """Return the top content ``paths`` for each ``host``, sorted by descending votes, then alphabetically.

    Each entry holds the generalised ``path`` and the most common exact final ``step`` among its votes.
    """
    vote = map_texts("html", _vote_for_paths, "struct<path string, step string>")
    page_votes = (
        pages.select(_host().alias("host"), vote.alias("vote"))
        .select("host", "vote.*")
        .dropna()
    )
    step_counts = page_votes.groupBy("host", "path", "step").count()
    most_common_step = F.max_by("step", F.struct("count", "step")).alias("step")
    path_counts = step_counts.groupBy("host", "path").agg(
        most_common_step, F.sum("count").alias("votes")
    )
    candidates = path_counts.filter(F.col("votes") >= MIN_VOTES)
    ranked = top_n_per_key(
        candidates, ["host"], [F.desc("votes"), "path"], MAX_PATHS, "place"
    )
    sorted_paths = F.sort_array(
        F.collect_list(F.struct("place", "path", "step", "votes"))
    )
    host_paths = ranked.groupBy("host").agg(sorted_paths.alias("paths"))
    top_paths = F.filter(
        "paths", lambda path: path["votes"] >= MIN_SHARE * F.col("paths")[0]["votes"]
    )
    return host_paths.withColumn("paths", top_paths)


def _host() -> Column:
    return F.nullif(
        F.lower(
            F.regexp_extract("url", r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
        ),
        F.lit(""),
    )


def _vote_for_paths(sources: pa.Array) -> pa.Array:
    tag_cache = BoundedCache(read_opening, _TAG_CACHE_SIZE)
    votes = []
    for source in sources.to_pylist():
        best = max(Page(source, tag_cache).containers(), key=_SCORE_KEY)
        votes.append(
            ("/".join(best.path), best.opening.step) if best.score else (None, None)
        )
    return pa.array(votes, pa.struct({"path": pa.string(), "step": pa.string()}))


def _select_content_elements(
    containers: list[Element], ranked_paths: list[dict]
) -> list[Element]:
    """Return the highest-scoring container at the first matching path, plus siblings with the same selector."""
    for candidate in ranked_paths:
        if matches := [
            element
            for element in containers
            if "/".join(element.path) == candidate["path"]
        ]:
            containers = [
                element
                for element in matches
                if element.opening.step == candidate["step"]
            ] or matches
            break
    best = max(containers, key=_SCORE_KEY)
    if best.opening.step in ("article", "div", "td"):
        # Without a class or id, a matching tag does not imply that siblings are part of the same content.
        return [best]
    return [
        element
        for element in containers
        if element.parent is best.parent and element.opening.step == best.opening.step
    ]
