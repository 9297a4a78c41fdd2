"""The main text of web pages by tree scoring.

Blocks of text pass points for their length and commas up to their ancestors, less
where the text is links. The article is the best-scoring container, or the ``article`` or
``main`` element around it, with the siblings that score well enough and the headings and
paragraphs that stand beside it; menus, adverts and the like never count.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Comments, elements whose content is never page text, tags with their attributes,
# and other markup. Everything between two matches is text.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|math|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>?"
    r"|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Words in class, id or role that mark something other than the article. "no-sidebar" and
# the like describe the page around them.
_BESIDE = re.compile(
    r"(?<![a-z0-9])(?<!\bno[-_])(?<!\bhas[-_])(?<!\bwith[-_])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disqus"
    r"|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination"
    r"|pager|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe"
    r"|toolbar|widget|contentinfo|complementary|search)(?![a-z0-9])",
    re.IGNORECASE,
)
# Words that mark lists of links, but also occur in the names of an article's sections.
_LINK_LISTS = frozenset(["related", "search"])
_BESIDE_TAGS = frozenset("nav header footer aside form button select dialog menu head".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr br img".split()
)
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 pre li dt dd td th blockquote figcaption".split())
# An opening tag that ends an open element of the listed kinds, up to its list or table.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
    "td": ("td", "th"), "th": ("td", "th"), "option": ("option",),
}
_SCOPES = frozenset("ul ol dl table tbody thead tfoot select".split())
_HEADLINES = frozenset(["h1", "h2"])

# How an element is marked: as part of the article, as a list of links if it holds mostly
# links, as a header, of which an article keeps the headlines, or as something else.
_ARTICLE, _LINKS, _HEADER, _OTHER = range(4)


def _mark(tag: str, names: str) -> int:
    if tag in _BESIDE_TAGS:
        return _HEADER if tag == "header" else _OTHER
    found = _BESIDE.search(names) if names else None
    if not found:
        return _ARTICLE
    word = found[0].lower()
    if tag in ("html", "body", "article", "main"):
        return _OTHER if tag == "article" and word.startswith("comment") else _ARTICLE
    return _LINKS if word in _LINK_LISTS else _HEADER if word == "header" else _OTHER


class _Page:
    """Elements and text blocks of one page, in page order."""

    def __init__(self) -> None:
        self.parent, self.tag, self.names, self.mark = [-1], ["html"], [""], [_ARTICLE]
        self.dropped = [False]  # inline adverts and the like
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self.open, self.counts = [0], Counter()
        self.parts: list[str] = []
        self.linked = self.links = 0

    def text(self, piece: str) -> None:
        if piece and not self.dropped[self.open[-1]]:
            piece = html.unescape(piece)
            self.parts.append(piece)
            self.linked += len(piece) if self.counts["a"] else 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                at = self.open[-1]
                while self.tag[at] in _INLINE and self.parent[at] >= 0:
                    at = self.parent[at]
                self.blocks.append((at, text, min(self.linked, len(text))))
            self.parts, self.linked = [], 0

    def close(self, depth: int) -> None:
        for element in self.open[depth:]:
            self.counts[self.tag[element]] -= 1
        del self.open[depth:]

    def end(self, tag: str) -> None:
        if self.counts[tag] > 0:
            depth = len(self.open) - 1
            while self.tag[self.open[depth]] != tag:
                depth -= 1
            self.close(depth)

    def start(self, tag: str, attributes: str) -> None:
        if tag not in _INLINE:
            if self.counts["p"]:
                self.end("p")
            for depth in range(len(self.open) - 1, 0, -1) if tag in _ENDS else ():
                above = self.tag[self.open[depth]]
                if above in _ENDS[tag]:
                    self.close(depth)
                if above in _SCOPES:
                    break
        if tag in _VOID:
            return
        names = " ".join(_NAMES.findall(attributes)) if attributes else ""
        above = self.open[-1]
        self.parent.append(above)
        self.tag.append(tag)
        self.names.append(names)
        mark = _mark(tag, names)
        self.mark.append(mark)
        self.dropped.append(self.dropped[above] or (mark == _OTHER and tag in _INLINE))
        self.open.append(len(self.tag) - 1)
        self.counts[tag] += 1


def _parse(page: str) -> _Page:
    tree, at = _Page(), 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            tree.text(page[at : found.start()])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            tree.text(" ")
        elif tag not in _INLINE:
            tree.end_block()
        if found[2]:
            tree.end(tag)
        else:
            tree.start(tag, found[4])
    tree.text(page[at:])
    tree.end_block()
    return tree


def _in_article(tree: _Page, size: list[int], links: list[int]) -> list[bool]:
    """Which elements are free of marks, their own and those of the elements around them."""
    # An element that holds most of the page and its headline, or a form with long texts,
    # surrounds the article, whatever its mark.
    titled = [t in ("h1", "main", "article") and not m for t, m in zip(tree.tag, tree.mark)]
    forms = [-1]  # the innermost form around each element
    for element in range(1, len(tree.tag)):
        forms.append(element if tree.tag[element] == "form" else forms[tree.parent[element]])
    for element, text, linked in tree.blocks:
        if forms[element] > 0 and len(text) >= 200 and linked * 4 < len(text):
            titled[forms[element]] = True
    for element in range(len(tree.tag) - 1, 0, -1):
        if titled[element]:
            titled[tree.parent[element]] = True
    free, header, article = [True], [False], [False]
    for element in range(1, len(tree.tag)):
        above, tag, mark = tree.parent[element], tree.tag[element], tree.mark[element]
        if titled[element] and size[element] * 2 > size[0]:
            mark = _ARTICLE
        elif mark == _LINKS and links[element] * 4 < size[element]:
            mark = _ARTICLE
        article.append(article[above] or tag in ("article", "main"))
        headline = tag in _HEADLINES and article[element] and mark in (_ARTICLE, _HEADER)
        # Inside an article's header only headlines are free.
        inside = free[above] or header[above]
        header.append(inside and not headline and article[element]
                      and (mark == _HEADER or (header[above] and mark == _ARTICLE)))
        free.append(inside and (headline or (free[above] and mark == _ARTICLE)))
    return free


def _best_container(tree: _Page, blocks: list[tuple[int, str, int]]) -> tuple[int, dict[int, float]]:
    """The element with most points, and the points of all."""
    points: dict[int, float] = Counter()
    lengths: dict[int, int] = Counter()
    links: dict[int, int] = Counter()
    for element, text, linked in blocks:
        worth = 1 + text.count(",") + min(len(text) / 100, 3) if len(text) >= 25 else len(text) / 100
        worth *= 1 - linked / len(text)
        at = tree.parent[element] if tree.tag[element] in _PARAGRAPHS else element
        for share in (1, 1 / 2, 1 / 6, 1 / 9):
            if at < 0:
                break
            points[at] += worth * share
            lengths[at] += len(text)
            links[at] += linked
            at = tree.parent[at]
    score = {e: p * (1 - links[e] / lengths[e]) for e, p in points.items()}
    return min(score, key=lambda e: (-score[e], e)), score


def main_text(page: str | None) -> str:
    """The article of an HTML page: its blocks in page order, one per line.

    Character references are decoded and white space within a block is one space. A
    page without text outside menus, adverts and the like gives an empty string.
    """
    tree = _parse(page) if page else None
    if not tree or not tree.blocks:
        return ""
    size, links = [0] * len(tree.tag), [0] * len(tree.tag)
    for element, text, linked in tree.blocks:
        size[element] += len(text)
        links[element] += linked
    for element in range(len(tree.tag) - 1, 0, -1):
        size[tree.parent[element]] += size[element]
        links[tree.parent[element]] += links[element]
    free = _in_article(tree, size, links)
    blocks = [block for block in tree.blocks if free[block[0]]]
    if not blocks:
        return ""
    best, score = _best_container(tree, blocks)
    enough = score[best] / 5
    around = [best]
    while tree.parent[around[-1]] >= 0:
        around.append(tree.parent[around[-1]])
    for tag in ("main", "article"):  # the outermost article, else the outermost main
        best = next((e for e in reversed(around) if tree.tag[e] == tag), best)
    around = set(around[around.index(best) + 1 :])

    def belongs(element: int) -> bool:
        """Whether a sibling of the best container is a part of the article."""
        alike = tree.names[element] and tree.names[element] == tree.names[best]
        return score.get(element, 0) >= enough or (
            tree.tag[element] == tree.tag[best] and (alike or tree.tag[best] == "section")
        )

    inside = [False] * len(tree.tag)
    for element, above in enumerate(tree.parent):
        inside[element] = (
            element == best
            or (above >= 0 and inside[above])
            or (element > 0 and above == tree.parent[best] and belongs(element))
        )
    return "\n".join(
        text
        for element, text, linked in blocks
        if inside[element]
        # Headings and paragraphs right beside the best container or those around it.
        or (
            tree.parent[element] in around
            and linked * 4 < len(text)
            and (tree.tag[element] in _PARAGRAPHS or len(text) >= 80)
        )
    )


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored. A null page has
    empty text; repeated rows are returned as often as they occur.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(2).to_pylist()]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string()), sizes],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint"
    )
