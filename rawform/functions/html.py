"""Reading elements out of HTML pages.

HTML cannot be navigated with regular expressions or XPath (real pages are not XML),
so each page is read once by a small tree builder on the standard library's tokenizer,
inside an Arrow-batched pandas UDF. One pass answers every selector of a query; the
result is plain arrays of strings that the rest of the plan processes JVM-side.

Reading rules, the lenient ones browsers and forgiving parsers share:

* No end tag is implied: an open ``<p>`` is not closed by the next ``<p>``; they nest.
* An end tag closes every open element back to its matching start tag; an end tag
  with no open start tag is ignored.
* Void elements (listed below) never have content.
* Text and attribute values have entities decoded. An element's text joins all its
  descendant text with no separator, leaving out comments, scripts and styles.

A page's text is held once, and an element knows where its own part starts and ends. So
pages with thousands of unclosed, nested paragraphs take time in proportion to their size,
as long as a selector does not ask for the text of each (see ``Selector.mentions``).
"""

from __future__ import annotations

import re
import sys

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HTML void elements: they cannot hold content, so no end tag is awaited.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements whose text is code or styling, not content.
NON_TEXT_ELEMENTS = frozenset(["script", "style"])


@dataclass(frozen=True)
class Mention:
    """Texts in which ``pattern`` occurs and that do not start with ``not_prefix``. The
    pattern is a regular expression whose matches cannot overlap, such as a word."""

    pattern: str
    not_prefix: str | None = None


@dataclass(frozen=True)
class Selector:
    """Elements to read inside the first container of a page.

    The container is the first ``container_tag`` element (document order) whose class
    attribute equals ``container_class`` exactly, or simply the first
    ``container_tag`` element when ``container_class`` is None. Targets are its
    descendants with tag ``tag`` and/or class token ``class_token``. ``attribute``
    reads that attribute of targets having it instead of their text.
    ``sibling_tag`` turns the selector into a heading walk: each target is a heading
    whose items are its following sibling elements up to the first one that is not a
    ``sibling_tag`` element.
    With ``mentions``, only the text of the first target is returned and that of the first
    target for each mention, in document order.
    """

    name: str
    container_tag: str
    container_class: str | None
    tag: str | None = None
    class_token: str | None = None
    attribute: str | None = None
    sibling_tag: str | None = None
    mentions: tuple[Mention, ...] = ()

    def result_type(self) -> T.DataType:
        if self.sibling_tag:
            return T.ArrayType(
                T.StructType(
                    [
                        T.StructField("heading", T.StringType()),
                        T.StructField("item", T.StringType()),
                    ]
                )
            )
        return T.ArrayType(T.StringType())


class _Text:
    """The text of a page, collected piece by piece."""

    def __init__(self):
        self.pieces = []
        self.length = 0

    def add(self, piece: str) -> None:
        self.pieces.append(piece)
        self.length += len(piece)

    def whole(self) -> str:
        if len(self.pieces) != 1:
            self.pieces = ["".join(self.pieces)]
        return self.pieces[0]


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent", "page", "start", "end")

    def __init__(self, tag, attrs, parent, page):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent
        self.page = page
        self.start = self.end = page.length

    def text(self) -> str:
        return self.page.whole()[self.start : self.end]

    def iter_descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(node.children))

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return value.split() if value else []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = _Text()
        self.root = _Node("#document", {}, None, self.page)
        self.open = [self.root]
        self.open_tags = Counter()

    def _add(self, tag, attrs):
        attrs = {k: ("" if v is None else v) for k, v in attrs}
        node = _Node(tag, attrs, self.open[-1], self.page)
        self.open[-1].children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._add(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def _close_last(self):
        node = self.open.pop()
        node.end = self.page.length
        self.open_tags[node.tag] -= 1
        return node.tag

    def handle_endtag(self, tag):
        if self.open_tags[tag] > 0:
            while self._close_last() != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in NON_TEXT_ELEMENTS:
            self.page.add(data)

    def close(self):
        super().close()
        while self.open:
            self._close_last()


def parse_document(html: str) -> _Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _find_container(root: _Node, selector: Selector) -> _Node | None:
    for node in root.iter_descendants():
        if node.tag != selector.container_tag:
            continue
        if selector.container_class is None or node.attrs.get("class") == selector.container_class:
            return node
    return None


def _is_target(node: _Node, selector: Selector) -> bool:
    if selector.tag is not None and node.tag != selector.tag:
        return False
    if selector.class_token is not None and selector.class_token not in node.classes():
        return False
    if selector.attribute is not None and selector.attribute not in node.attrs:
        return False
    return True


def _mentioning(targets: list[_Node], mentions: tuple[Mention, ...]) -> list[_Node]:
    """The first target, and the first for each mention, in document order."""
    if not targets:
        return []
    text = targets[0].page.whole()
    chosen = {0}
    for mention in mentions:
        found = [match.span() for match in re.finditer(mention.pattern, text)]
        starts = [start for start, _ in found]
        for nth, node in enumerate(targets):
            at = bisect_left(starts, node.start)
            if at == len(found):
                break  # later targets start later
            excluded = mention.not_prefix and text.startswith(mention.not_prefix, node.start, node.end)
            if found[at][1] <= node.end and not excluded:
                chosen.add(nth)
                break
    return [targets[nth] for nth in sorted(chosen)]


def select(root: _Node, selector: Selector):
    """Apply one selector to a parsed page; None when the container is missing."""
    container = _find_container(root, selector)
    if container is None:
        return None
    targets = [n for n in container.iter_descendants() if _is_target(n, selector)]
    if selector.sibling_tag:
        pairs = []
        for heading in targets:
            siblings = heading.parent.children
            start = siblings.index(heading) + 1
            heading_text = heading.text()
            for sibling in siblings[start:]:
                if sibling.tag != selector.sibling_tag:
                    break
                pairs.append({"heading": heading_text, "item": sibling.text()})
        return pairs
    if selector.attribute is not None:
        return [n.attrs[selector.attribute] for n in targets]
    if selector.mentions:
        targets = _mentioning(targets, selector.mentions)
    return [n.text() for n in targets]


def read_page(html: str | None, selectors: tuple[Selector, ...]) -> dict:
    if html is None:
        return {s.name: None for s in selectors}
    root = parse_document(html)
    return {s.name: select(root, s) for s in selectors}


def select_elements(html: Column, selectors: tuple[Selector, ...] | list[Selector]) -> Column:
    """One struct column with a field per selector, read in a single pass per page.

    Each field is an array of strings in document order (text, or the attribute), an
    array of ``(heading, item)`` structs for heading walks, or NULL when the page has
    no container for that selector.
    """
    selectors = tuple(selectors)
    schema = T.StructType([T.StructField(s.name, s.result_type()) for s in selectors])

    @F.pandas_udf(schema)
    def read_pages(pages: pd.Series) -> pd.DataFrame:
        rows = [read_page(page, selectors) for page in pages]
        return pd.DataFrame(rows, columns=[s.name for s in selectors])

    # Marked non-deterministic so the optimizer never copies the call into a pushed-down
    # filter, which would parse every page twice.
    return read_pages.asNondeterministic()(html)


# Python workers receive this module's code with the UDF itself, so the reader run
# on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
