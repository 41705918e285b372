"""Tests for main-text extraction, using synthetic pages and hosts."""

import pytest

from moodline.llm.extraction import extract_main_text, learn_host_paths
from tests.llm.corpus import prose, table, to_sorted_tuples, with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Title <b></title><style>p {}</style>
<script>if (a < b) document.write("</p><p>no")</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div id="cookieNotice">We use cookies.</div>
<main><article><h1>Head&shy;line</h1><p>One   <b>bo</b>ld\n&amp; &lt;p&gt; &#233;&nbsp;x<br>two
<p title="a > b">Three <a href=x>link</a>.<!-- <p>gone</p> --><div class="ad-slot">Buy</div>
<ul><li>four<li>five</ul><ul><li><a href=1>More</a><li><a href=2>Links</a></ul><p hidden>secret</p>
<form><input name=q>Search</form><table><tr><td>six<td>seven</table>
<section class="comments"><article><p>A reader writes a great deal more than the author did.</p></article></section>
</article><aside>Side</aside></main><footer>&copy; Site</footer>"""

CASES = {
    BOILERPLATE_HTML: "Head\xadline One bold & <p> é x two Three link. four five six seven",
    "just text": "just text",
    "<P>upper</P><P>case</P>": "upper case",
    "<p>1 < 2 and 3 <4</p>": "1 < 2 and 3 <4",
    "<article><p><b>open<br><p>tags</b></div></span><p>stray": "open tags stray",
    "<p>cut off <a href='x": "cut off",
    "<p>kept</p><!-- never closed <p>lost": "kept",
    "<p>kept</p><script>never closed": "kept",
    "<form><div class=page><h1>Whole page</h1><p>in a form</p></div></form>": "Whole page in a form",
    "<div class='layout sidebar-left'><article><h1>A</h1><p>wrapped</p></article></div>": "A wrapped",
    "<div><section><p>first and longer part</p></section><section><p>second</p></section></div>": (
        "first and longer part second"
    ),
    "<nav><a>only</a></nav><footer>boilerplate</footer>": "",
    "<div>" * 20_000 + "deep": "deep",
    "<p>" + "word " * 200_000: " ".join(["word"] * 200_000),
    "": "",
    None: "",
}


def make_article_page(seed, comment_words):
    """Return an HTML page with non-semantic class names, and its article text."""
    article = prose(40, seed=seed)
    comment = prose(comment_words, seed=-seed)
    return (
        f"<div class='w p-{seed}'><div class=k1><p>{article}</div><div class=k2><p>{comment}</div></div>",
        article,
    )


def test_extracts_main_text_from_standalone_pages(spark):
    pages_df = table(
        spark, [(page_id, None, html) for page_id, html in enumerate(CASES)], SCHEMA
    )
    assert [
        row.text for row in extract_main_text(pages_df).orderBy("page_id").collect()
    ] == list(CASES.values())


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_host_consensus_path_overrides_outlier_page(request, session):
    article_pages = [
        make_article_page(seed, comment_words=400 if seed == 1 else 5)
        for seed in range(1, 13)
    ]
    rows = [
        (page_id, f"https://user@News.Example:80/{page_id}?q", html)
        for page_id, (html, _) in enumerate(article_pages)
    ]
    rows += [
        (20, "https://other.example/", article_pages[0][0]),
        (21, "http://news.example/", "<p>another layout"),
    ]
    pages_df = table(request.getfixturevalue(session), rows, SCHEMA)

    texts = dict(extract_main_text(pages_df).select("page_id", "text").collect())
    assert [texts[page_id] for page_id in range(12)] == [
        article for _, article in article_pages
    ]
    assert (texts[20], texts[21]) == (prose(400, seed=-1), "another layout")
    assert to_sorted_tuples(learn_host_paths(pages_df)) == [
        ("news.example", [(1, "body/div.p-0.w/div.k0", "div.k1", 12)])
    ]


def test_host_keeps_both_layouts_when_votes_tie(spark):
    html_pages = ["<main><p>one</p></main>", "<article><p>two</p></article>"] * 3
    pages_df = table(
        spark,
        [(page_id, "//site.example", html) for page_id, html in enumerate(html_pages)],
        SCHEMA,
    )
    assert [path.path for path in learn_host_paths(pages_df).first().paths] == [
        "body/article",
        "body/main",
    ]
    assert to_sorted_tuples(extract_main_text(pages_df), "page_id", "text") == list(
        enumerate(["one", "two"] * 3)
    )


def test_handles_nulls_duplicates_conflicting_columns_and_empty_tables(spark):
    rows = [
        (None, None, None),
        (1, "no url", "<p>a"),
        (2, "http://h/", "<p>b"),
        (2, "http://h/", "<p>b"),
    ]
    expected = [
        (None, None, ""),
        (1, "no url", "a"),
        (2, "http://h/", "b"),
        (2, "http://h/", "b"),
    ]
    assert to_sorted_tuples(
        extract_main_text(with_conflicting_columns(table(spark, rows, SCHEMA)))
    ) == to_sorted_tuples(expected)
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []
