"""The HTML reader against trees generated by the test: render a random tree to HTML
(with entities, comments and scripts), read it back, and compare with the texts the
tree itself defines."""

import html as htmllib

from hypothesis import given, settings
from hypothesis import strategies as st

from rawform.functions.html import Selector, read_page

TAGS = ["div", "p", "span", "b", "section"]
CLASSES = ["", "box", "box main", "main box", "title", "x title"]
WORDS = st.text(alphabet="ab &<>é\n", min_size=0, max_size=6)


@st.composite
def trees(draw, depth=0):
    tag = draw(st.sampled_from(TAGS))
    cls = draw(st.sampled_from(CLASSES))
    children = []
    for _ in range(draw(st.integers(0, 3 if depth < 3 else 0))):
        if draw(st.booleans()):
            children.append(draw(WORDS))
        else:
            children.append(draw(trees(depth=depth + 1)))
    return (tag, cls, children)


def render(node) -> str:
    if isinstance(node, str):
        return htmllib.escape(node, quote=False)
    tag, cls, children = node
    attr = f' class="{cls}"' if cls else ""
    inner = "".join(render(c) for c in children)
    # A comment and a script inside every element; neither counts as text.
    return f"<{tag}{attr}><!-- note --><script>var s = '</p>';</script>{inner}</{tag}>"


def text_of(node) -> str:
    if isinstance(node, str):
        return node
    return "".join(text_of(c) for c in node[2])


def walk(node):
    if isinstance(node, str):
        return
    yield node
    for child in node[2]:
        yield from walk(child)


def expected(root, container_class, tag=None, class_token=None):
    container = next((n for n in walk(root) if n[0] == "div" and n[1] == container_class), None)
    if container is None:
        return None
    found = []
    for node in list(walk(container))[1:]:
        if tag is not None and node[0] != tag:
            continue
        if class_token is not None and class_token not in node[1].split():
            continue
        found.append(text_of(node))
    return found


@settings(max_examples=300, deadline=None)
@given(root=trees())
def test_reader_matches_the_generated_tree(root):
    page = "<html><body>" + render(root) + "</body></html>"
    selectors = (Selector("ps", "div", "box main", tag="p"),
                 Selector("titles", "div", "box", class_token="title"))
    got = read_page(page, selectors)
    assert got["ps"] == expected(root, "box main", tag="p")
    assert got["titles"] == expected(root, "box", class_token="title")
