"""The main text of web pages, found by how much text stands on each tag path.

Paragraphs of an article share a path of tags from the root, and so do the
entries of a menu. For each path of a page the text length and the punctuation
per occurrence are taken, smoothed over neighbouring blocks and fused into one
score. Paths above a threshold are content; the smallest element around them is
the article, and its text is what remains of the page.

Parts that are never article text by their tag, role or name (menus, adverts,
reader comments and the like) are left out before paths are scored.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Share of the page's typical content score from which on a path is content.
MIN_SCORE = 0.05
#: Share of the content that an element must hold to be searched alone, and the same for one marked as article.
WHOLE, MARKED = 0.95, 0.5

# A comment, a tag with its attributes, another declaration, or text. What is not closed runs to the end, as in browsers.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)>?+|<[!?/][^>]*+>?+|[^<]++|<""", re.S
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s"']++))""", re.I)
_PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?…。，、！？؟।]")

# Elements of HTML by how they take part in a page.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_NEVER = frozenset(
    "script style title textarea iframe noembed noframes noscript template svg canvas audio video object select button"
    " datalist nav aside footer menu dialog".split()
)
_CELL, _ROW = {"td", "th"}, {"td", "th", "tr"}
#: Open elements that a start tag ends, besides a paragraph.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": _CELL, "th": _CELL, "tr": _ROW,
    "tbody": _ROW | {"thead", "tbody"}, "tfoot": _ROW | {"thead", "tbody"}, "body": {"head"},
}

#: Elements that can be a whole article; others are parts of one.
_CONTAINERS = frozenset("html body main article section div center form table tbody tr td".split())

# Words in the names of elements that hold no article text: any word that starts so, and whole words.
_NAME_STARTS = (
    "advert", "breadcrumb", "comment", "consent", "cookie", "disqus", "gdpr", "masthead", "navbar", "navigation", "newsletter",
    "pagination", "popup", "recommend", "related", "repl", "sidebar", "sponsor", "subscri", "toolbar",
)
_NAMES = frozenset(
    "ad ads adsbygoogle alert banner complementary contentinfo copyright dialog footer form header login menu menubar modal nav notice notification"
    " overlay pager promo search share sharing signup social widget".split()
)
#: Words that turn a name into a statement about the page, as in "has-sidebar" or "tag-cookies".
_STATEMENTS = frozenset("has with no without open closed off enabled disabled tag category".split())
#: Parts of a page; a form around one of them is no form of the page but holds it.
_PAGE_PARTS = frozenset("article header nav footer h2".split())


def _is_named_aside(attributes: str) -> bool:
    """Whether a class, id or role tells that the element is not part of the article."""
    for found in _ATTRIBUTE.finditer(attributes):
        for name in (found[2] or found[3] or found[4] or "").split():
            words = [w.lower() for w in _PIECE.findall(name)]
            if _STATEMENTS.isdisjoint(words) and any(w in _NAMES or w.startswith(_NAME_STARTS) for w in words):
                return True
    return False


class _Element(NamedTuple):
    """An open element. ``block`` is the place of its innermost block element among the open ones."""

    tag: str
    node: int
    path: int
    aside: int
    in_link: bool
    in_article: bool
    dropped: bool
    block: int


class _Block(NamedTuple):
    """A run of text without a block boundary inside."""

    node: int
    path: int
    aside: int
    text: str
    linked: int


class _Page:
    """The blocks of a page with the tree of its block elements."""

    def __init__(self, source: str):
        self.blocks: list[_Block] = []
        self.parents, self.tags = [-1], [""]
        self._paths: dict[tuple[int, str], int] = {}
        #: Elements that may turn out to surround the article: their outer one, and whether they do.
        self._outer_aside, self.is_article = [-1], [False]
        self._is_form = [False]
        self._open = [_Element("", 0, 0, 0, False, False, False, 0)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0
        self._read(source)
        self._end_block()

    def _read(self, source: str) -> None:
        at = 0
        while at < len(source):
            token = _TOKEN.match(source, at)
            at = token.end()
            tag = token[2] and token[2].lower()
            if tag is None:
                if source[token.start()] != "<" or at == token.start() + 1:
                    self._add(html.unescape(token[0]))
            elif token[1]:
                self._end_tag(tag)
            elif tag in _VOID:
                if tag in _BLOCK:
                    self._end_block()
                elif tag == "br":
                    self._add(" ")
            elif tag in _RAW:
                end = re.compile(f"</{tag}", re.I).search(source, at)
                at = end.start() if end else len(source)
            else:
                self._start_tag(tag, token[3])

    def _add(self, text: str) -> None:
        inner = self._open[-1]
        if not inner.dropped:
            self._parts.append(text)
            self._linked += len(text) if inner.in_link else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            inner = self._open[-1]
            self.blocks.append(_Block(inner.node, inner.path, inner.aside, text, min(self._linked, len(text))))
        self._parts, self._linked = [], 0

    def _close(self, place: int) -> None:
        while len(self._open) > place:
            self._places[self._open.pop().tag].pop()

    def _end_tag(self, tag: str) -> None:
        places = self._places[tag]
        if not places:
            return
        if tag in _BLOCK:
            self._end_block()
            self._close(places[-1])
        elif places[-1] > self._open[-1].block:  # an inline element does not end the blocks inside it
            self._close(places[-1])

    def _start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK
        if is_block:
            self._end_block()
            ended = _ENDS.get(tag, set()) | {"p"}
            while self._open[self._open[-1].block].tag in ended:
                self._close(self._open[-1].block)
        outer = self._open[-1]
        node, path, aside = outer.node, outer.path, outer.aside
        if is_block:
            path = self._paths.setdefault((path, tag), len(self._paths) + 1)
            self.parents.append(node)
            self.tags.append(tag)
            node = len(self.tags) - 1
        dropped = outer.dropped or tag in _NEVER or (tag == "header" and not outer.in_article)
        if tag in ("main", "h1"):  # whatever surrounds the headline is no aside
            around = aside
            while around and not self.is_article[around]:
                self.is_article[around] = True
                around = self._outer_aside[around]
        elif tag in _PAGE_PARTS and self._is_form[aside]:
            self.is_article[aside] = True
        is_named = tag not in ("html", "body", "main", "h1") and _is_named_aside(attributes)
        if not dropped and (tag == "form" or is_named):
            self._outer_aside.append(aside)
            self.is_article.append(False)
            self._is_form.append(tag == "form")
            aside = len(self.is_article) - 1
        place = len(self._open)
        self._places[tag].append(place)
        self._open.append(
            _Element(
                tag, node, path, aside, outer.in_link or tag == "a", outer.in_article or tag in ("article", "main"),
                dropped, place if is_block else outer.block,
            )
        )

    def candidates(self) -> list[_Block]:
        """The blocks that may be article text: those outside of asides."""
        hidden = [False] * len(self.is_article)
        for i in range(1, len(hidden)):
            hidden[i] = not self.is_article[i] or hidden[self._outer_aside[i]]
        return [b for b in self.blocks if not hidden[b.aside]]


def _content_paths(blocks: list[_Block]) -> set[int]:
    """The tag paths whose fused score of text length and punctuation reaches the threshold."""
    count, length, marks = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        count[b.path] += 1
        length[b.path] += len(b.text) - b.linked
        marks[b.path] += len(_MARKS.findall(b.text)) if b.linked < len(b.text) else 0
    smooth_length, smooth_marks = defaultdict(float), defaultdict(float)
    ratios = [(length[b.path] / count[b.path], marks[b.path] / count[b.path]) for b in blocks]
    for i, b in enumerate(blocks):
        before, after = ratios[i - 1] if i else (0, 0), ratios[i + 1] if i + 1 < len(blocks) else (0, 0)
        smooth_length[b.path] += (before[0] + 2 * ratios[i][0] + after[0]) / 4 / count[b.path]
        smooth_marks[b.path] += (before[1] + 2 * ratios[i][1] + after[1]) / 4 / count[b.path]
    scores = {p: smooth_length[p] * (1 + smooth_marks[p]) for p in count}
    typical = sum(scores[p] * length[p] for p in count) / max(1, sum(length.values()))
    return {p for p in count if scores[p] >= MIN_SCORE * typical}


def article_text(source: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none.

    Character references are decoded, and white space inside a block, line
    breaks included, becomes one space. Null is an empty page.
    """
    page = _Page(source or "")
    blocks = page.candidates()
    if not blocks:
        return ""
    content = _content_paths(blocks)
    # What each element holds: content text, headlines, and whether an article is marked there.
    held, headlines = [0] * len(page.tags), [0] * len(page.tags)
    marked = [tag in ("article", "main") for tag in page.tags]
    for b in blocks:
        held[b.node] += len(b.text) if b.path in content else 0
        headlines[b.node] += page.tags[b.node] == "h1"
    if not any(headlines):  # then the first lesser heading right before content is the headline
        heads = [b.node for b, after in pairwise(blocks) if page.tags[b.node] == "h2" and after.path in content]
        for node in heads[:1]:
            headlines[node] = 1
    children = defaultdict(list)
    for node in range(len(page.tags) - 1, 0, -1):  # elements follow their parents
        parent = page.parents[node]
        held[parent] += held[node]
        headlines[parent] += headlines[node]
        marked[parent] |= marked[node]
        children[parent].append(node)
    top = 0
    while children[top] and page.tags[top] != "article":
        best = max(children[top], key=lambda n: (held[n], -n))
        enough = held[best] >= (MARKED if marked[best] else WHOLE) * held[top]
        if not enough or page.tags[best] not in _CONTAINERS or headlines[best] < headlines[top]:
            break
        top = best
    inside = [False] * len(page.tags)
    inside[top] = True
    for node in range(top + 1, len(page.tags)):
        inside[node] = inside[page.parents[node]]
    kept = [b for b in blocks if inside[b.node]]
    if page.tags[top] not in ("article", "main"):  # nothing marks where the article starts and ends
        places = [i for i, b in enumerate(kept) if b.path in content]
        kept = kept[places[0] : places[-1] + 1] if places else kept
    return "\n".join(b.text for b in kept)


@F.pandas_udf(T.StringType())
def _article_texts(sources: pd.Series) -> pd.Series:
    return pd.Series([article_text(s) for s in sources], dtype=object)


def extract_articles(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, in place of ``column``.

    Each row is judged by itself, so repeated rows have equal texts. Null and
    empty pages, and pages without an article, have an empty text. A column
    that is already called ``text`` is replaced; the others stay.
    """
    others = [c for c in pages.columns if c not in (column, "text")]
    return pages.select(*[F.col(f"`{c}`") for c in others], _article_texts(column).alias("text"))
