"""A linear-time HTML parser that extracts a page's elements and text and tolerates malformed markup."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from moodline.llm.segments import BoundedCache

CONTAINER_TAGS = frozenset("article center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6
    header hgroup li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
# Void elements, plus those that occur once in every page, explicitly or implicitly.
SKIPPED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "a": "a",
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments consent cookie
    cookies discussion foot footer header masthead menu modal nav navbar navigation newsletter notice pager pagination
    popup promo related replies reply responses share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Class names with these prefixes describe the layout or topic rather than the element's purpose.
MODIFIER_WORDS = frozenset("category has no tag with without".split())

PATH_STEPS = 12
# A block within an article is treated as a menu if its fraction of link text exceeds this threshold.
MAX_LINK_DENSITY = 0.7

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (iframe|noscript|script|style|textarea|title)(?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
        | [!?/][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_NUMBER = re.compile(r"\d+")


class StartTag(NamedTuple):
    """A parsed start tag. ``step`` is its selector (tag plus classes or id); ``general`` masks the numbers in it."""

    tag: str
    step: str = ""
    general: str = ""
    is_boilerplate: bool = False
    is_suspect: bool = False
    is_article: bool = False


@dataclass(slots=True)
class Element:
    """An HTML element, with its index range in ``Page.pieces`` and the text statistics used for scoring."""

    opening: StartTag
    parent: Element | None
    path: tuple[str, ...]
    start: int
    stop: int = 0
    chars: int = 0
    link_chars: int = 0
    # Prose in a nested container gets half weight, so the innermost container around the article scores highest.
    prose: float = 0.0
    holds_headline: bool = False
    owns_headline: bool = False
    is_dropped: bool = False

    @property
    def score(self) -> float:
        """Content score. The higher it is, the more likely the element is the main article."""
        return (
            self.prose
            * (2 if self.owns_headline else 1)
            * (2 if self.opening.is_article else 1)
        )


class Page:
    """A parsed HTML page, with its text fragments (``pieces``) and ``elements`` in document order."""

    def __init__(self, source: str, tag_cache: BoundedCache) -> None:
        self.pieces: list[str] = []
        self.elements = [Element(StartTag("div"), None, ("body",), 0)]
        self._open = self.elements.copy()
        self._open_blocks = [0]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        parts = _MARKUP.split(source)
        self._add_text(parts[0])
        for closing, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if closing:
                self._end(name.lower())
            elif name:
                self._start(tag_cache[name, attributes], attributes.endswith("/"))
            if text:
                self._add_text(text)
        self._close_from(0)
        for element in self.elements[1:]:
            element.is_dropped |= element.parent.is_dropped

    def containers(self) -> list[Element]:
        """Return the candidate containers for the main content."""
        return [
            element
            for element in self.elements
            if element.opening.tag in CONTAINER_TAGS and not element.is_dropped
        ]

    def text_of(self, selected: list[Element]) -> str:
        """Return the text of the selected elements, excluding dropped elements and collapsing whitespace."""
        pieces = self.pieces.copy()
        for element in self.elements:
            if element.is_dropped and not element.parent.is_dropped:
                pieces[element.start : element.stop] = " " * (
                    element.stop - element.start
                )
        return " ".join(
            " ".join(
                "".join(pieces[element.start : element.stop]) for element in selected
            ).split()
        )

    def _add_text(self, text: str) -> None:
        self.pieces.append(html.unescape(text))
        element = self._open[-1]
        n_chars = len(text.strip())
        element.chars += n_chars
        if self._depths["a"]:
            element.link_chars += n_chars
        else:
            element.prose += n_chars

    def _start(self, start_tag: StartTag, is_self_closing: bool) -> None:
        tag = start_tag.tag
        if tag in SKIPPED_TAGS or (
            is_self_closing and tag not in BLOCK_TAGS and tag != "a"
        ):
            self.pieces.append(" " if tag in ("br", "hr") else "")
            return
        if tag in BLOCK_TAGS:
            self._end_within_block("p")
            self.pieces.append(" ")
        for end_tag in IMPLIED_END_TAGS.get(tag, "").split():
            self._end_within_block(end_tag)
        parent = self._open[-1]
        path = (
            (*parent.path[1 - PATH_STEPS :], start_tag.general)
            if tag in CONTAINER_TAGS
            else parent.path
        )
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._open_blocks.append(len(self._open))
        self._open.append(Element(start_tag, parent, path, len(self.pieces)))
        self.elements.append(self._open[-1])

    def _end(self, tag: str) -> None:
        if tag not in BLOCK_TAGS and tag not in BOILERPLATE_TAGS:
            self._end_within_block(tag)
            return
        if self._depths[tag]:
            self._close_from(self._depths[tag][-1])
        self.pieces.append(" ")

    def _end_within_block(self, tag: str) -> None:
        if self._depths[tag] and self._depths[tag][-1] >= self._open_blocks[-1]:
            self._close_from(self._depths[tag][-1])

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            element.stop = len(self.pieces)
            if element.parent:
                self._depths[element.opening.tag].pop()
                if element.opening.tag in BLOCK_TAGS:
                    self._open_blocks.pop()
                _propagate_to_parent(element)


def read_opening(start_tag: tuple[str, str]) -> StartTag:
    """Parse a (tag name, raw attribute string) pair into a ``StartTag``."""
    tag = start_tag[0].lower()
    attributes = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(start_tag[1])
    }
    classes = attributes.get("class", "").split()
    ids = attributes.get("id", "").split()
    name_words = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in classes + ids
    ]
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    has_boilerplate_name = any(
        BOILERPLATE_WORDS.intersection(words) and words[0] not in MODIFIER_WORDS
        for words in name_words
    )
    step = ".".join([tag, *sorted(classes)]) if classes else "#".join([tag, *ids])
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or is_hidden
    )
    return StartTag(
        tag,
        step,
        _NUMBER.sub("0", step),
        is_boilerplate,
        has_boilerplate_name or tag == "form",
        is_article,
    )


def _propagate_to_parent(element: Element) -> None:
    """Decide whether to drop a closed element and, if it is kept, add its statistics to its parent."""
    start_tag = element.opening
    parent = element.parent
    is_container = start_tag.tag in CONTAINER_TAGS
    if start_tag.tag == "h1":
        element.holds_headline = element.owns_headline = True
    is_menu = (
        is_container or start_tag.tag in ("ol", "ul")
    ) and element.link_chars > MAX_LINK_DENSITY * element.chars
    # Keep suspected boilerplate if it wraps a container with the headline, as page layout wrappers do.
    wraps_article = element.holds_headline and (
        start_tag.is_article or not element.owns_headline
    )
    element.is_dropped = start_tag.is_boilerplate or (
        (start_tag.is_suspect or is_menu) and not wraps_article
    )
    if not element.is_dropped:
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.prose += element.prose / 2 if is_container else element.prose
        parent.holds_headline |= element.holds_headline
        parent.owns_headline |= element.owns_headline and not is_container
