"""Extract the main text of web pages using composite text density.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
Density can't distinguish an article from a long notice or comment, so elements whose markup
identifies them as boilerplate count towards the page statistics but are never selected.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | frozenset(
    "address blockquote br caption dd dl dt figcaption figure hr legend li ol p pre summary tbody "
    "tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article body center details div fieldset main section table td".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related search share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Label words after one of these describe an element's neighbours or topic rather than its type.
_QUALIFIERS = frozenset("category has no tag topic with without".split())
# Start tag -> (open elements it implicitly closes, elements that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``, and its length ``n_chars``.

    Character references are decoded, whitespace is collapsed and blocks are joined with a single
    space. Null, empty and contentless pages produce an empty string. Unclosed and stray tags are
    tolerated, and nesting depth is unlimited. Ties between subtrees go to the first one.
    """

    @arrow_udf("string")
    def extract_text_udf(sources: pa.Array) -> pa.Array:
        decoded = (
            (source.as_py() or b"").decode(errors="replace") for source in sources
        )
        return pa.array(map(main_text, decoded), pa.string())

    with_text = pages.withColumn("text", extract_text_udf(col("html").cast("binary")))
    return with_text.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = _Page()
    # Python's parser may raise on "<![", which starts a comment, and on long numeric references.
    html = _LONG_CHAR_REF.sub(r"&#\1", html.replace("<![", "<! ["))
    page.feed(html.removeprefix("\N{BYTE ORDER MARK}"))
    page.close()
    _compute_node_metrics(page.nodes)
    _mark_content_nodes(page.nodes)
    return " ".join(
        "".join(text for node, text in page.texts if not node or node.kept).split()
    )


@dataclass(eq=False, repr=False)
class _Node:
    """A DOM element. Once metrics are computed, its counts include all descendants."""

    tag: str
    parent: _Node | None = None
    unseen: bool = False
    furniture: bool = False
    in_link: bool = False
    has_headline: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    # The container with the highest density sum in this subtree.
    best: _Node | None = None
    kept: bool = False


class _Page(HTMLParser):
    """Collect visible elements and text in document order. Text with no node separates blocks."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [_Node("body")]
        self.texts: list[tuple[_Node | None, str]] = []
        self._open = self.nodes.copy()
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self.texts.append((None, " "))
            if tag != "br":
                self._end(("p",))
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        # Ignore labels on headings, which describe topics, and inside code, which describe syntax.
        check_labels = tag not in _HEADING_TAGS and parent.tag not in ("code", "pre")
        node = _Node(
            tag,
            parent,
            unseen=parent.unseen or hidden or tag in _INVISIBLE_TAGS,
            furniture=tag in _BOILERPLATE_TAGS
            or (check_labels and _has_boilerplate_label(attributes)),
            in_link=parent.in_link or tag == "a",
            has_headline=tag in ("h1", "main"),
        )
        if not node.unseen:
            self.nodes.append(node)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.texts.append((None, " "))
        self._end((tag,))

    def handle_data(self, data: str) -> None:
        node = self._open[-1]
        if not node.unseen:
            self.texts.append((node, data))
            char_count = len(data.strip())
            node.own_chars = node.chars = node.chars + char_count
            node.link_chars += char_count * node.in_link

    def _end(self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()) -> None:
        """Close the innermost open element in ``tags`` and its descendants, if it is in scope."""
        depth = self._innermost(tags)
        if depth and depth > self._innermost(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )


def _has_boilerplate_label(attributes: dict[str, str]) -> bool:
    labels = " ".join([attributes.get(name, "") for name in ("class", "id", "role")])
    return any(map(_is_boilerplate_label, labels.split()))


def _is_boilerplate_label(label: str) -> bool:
    words = map(str.lower, _LABEL_WORD.findall(label))
    return not _BOILERPLATE_WORDS.isdisjoint(
        takewhile(lambda word: word not in _QUALIFIERS, words)
    )


def _compute_node_metrics(nodes: list[_Node]) -> None:
    """Compute each node's counts, density, density sum and best subtree."""
    body, *elements = nodes
    for node in reversed(elements):
        parent = node.parent
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags + 1
        parent.link_tags += node.link_tags + (node.tag == "a")
        parent.has_headline |= node.has_headline
    for node in elements:
        # A form or "sidebar-left" element that wraps the headline and most of the page is a layout
        # container, not boilerplate.
        wraps_page = (
            node.has_headline and 2 * node.chars > body.chars and node.tag != "header"
        )
        node.furniture = node.parent.furniture or (node.furniture and not wraps_page)
    for node in reversed(nodes):
        node.density = _composite_density(node, body)
        if node.furniture or not node.chars:
            continue
        if node.tag in _CONTAINER_TAGS:
            # Treat text directly inside a container as an additional child.
            node.density_sum += _composite_density(
                _Node("p", chars=node.own_chars), body
            )
            node.best = _pick_best_node(node, node.best)
        if node.parent:
            node.parent.density_sum += node.density
            node.parent.best = _pick_best_node(node.best, node.parent.best)


def _pick_best_node(earlier: _Node | None, later: _Node | None) -> _Node | None:
    if earlier and later:
        return earlier if earlier.density_sum >= later.density_sum else later
    return earlier or later


def _composite_density(node: _Node, body: _Node) -> float:
    """Return the node's characters per tag, penalised for links.

    Zero denominators are replaced with 1. The logarithm base is clamped to at least 2, since a
    base near 1 would inflate the density of very short text.
    """
    if not node.chars:
        return 0.0
    tag_count = node.tags or 1
    non_link_chars = (node.chars - node.link_chars) or 1
    expected_link_chars = (body.link_chars or 1) / body.chars * node.chars
    base = math.log(
        node.chars / non_link_chars * node.link_chars + expected_link_chars + math.e
    )
    inverse_link_ratio = (
        node.chars / (node.link_chars or 1) * tag_count / (node.link_tags or 1)
    )
    return node.chars / tag_count * math.log(inverse_link_ratio, max(base, 2))


def _mark_content_nodes(nodes: list[_Node]) -> None:
    """Mark the nodes that belong to the main content.

    The threshold is the minimum density on the path from the body to the subtree with the highest
    density sum. If that path contains an article element, the article is the content. Otherwise
    each block reachable from the body without falling below the threshold contributes its best
    subtree. Within the content, link lists below the threshold are excluded.
    """
    body, *elements = nodes
    path = [body.best or body]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    articles = [node for node in path if node.tag == "article"]
    (articles or path)[0].kept = True
    reachable = set() if articles else {body}
    for node in elements:
        if node.furniture:
            continue
        if node.parent in reachable and node.density >= threshold:
            reachable.add(node)
            if node.tag in _BLOCK_TAGS:
                (node.best or node).kept = True
        is_link_heavy = node.link_tags > 1 and 2 * node.link_chars > node.chars
        is_menu = (
            is_link_heavy
            and node.tag in _BLOCK_TAGS
            and node.tag != "p"
            and node.density < threshold
        )
        node.kept = (node.kept or node.parent.kept) and not is_menu
