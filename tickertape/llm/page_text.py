"""Main text of web pages by a tree-shaped graphical model.

Every element and every block of text of a page is a node with one of three states: around the
article, in the article, or furniture (menus, adverts, comments and the like). A potential joins each
node to its parent, another its state to what it looks like. Sum-product message passing, up the
tree and down again, gives every block's probability of being in the article. Both potentials are
counted on labelled pages: those that mark their article with an element of its own.

What the markup itself names as furniture is observed, and nothing inside furniture is article text. A name can also
tell of a page's layout, as in "with-sidebar". So it doesn't count for an element that holds the article's mark or title.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, inf, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickertape.llm.texts import read_texts

AROUND, ARTICLE, FURNITURE = range(3)
PAGE_WEIGHT = 50  # nodes that a labelled page counts for

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
          "u", "var", "wbr", "br"}
# A start tag of the key closes an open element of the value, unless one of the barriers stands between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "body": {"head"}}
BARRIERS = {"ul", "ol", "dl", "table", "select"}
# Elements, and words in class, id or role names, that are no part of an article.
FURNITURE_TAGS = {"aside", "button", "canvas", "dialog", "footer", "form", "head", "menu", "nav", "object", "select"} | RAW
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "dialog", "disqus", "footer", "form", "login", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pager", "pagination", "popup",
    "promo", "related", "replies", "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored",
    "subscribe", "subscription", "toolbar", "widget"}
CONTENT_NAMES = {"article", "body", "content", "entry", "main", "page", "post", "story", "text", "wrapper", "container", "layout"}
LANDMARKS = {"article", "main"}
KINDS = {"p": "paragraph", "blockquote": "paragraph", "pre": "paragraph", "h1": "heading", "h2": "heading", "h3": "heading",
         "h4": "heading", "h5": "heading", "h6": "heading", "li": "list", "ul": "list", "ol": "list", "dl": "list", "dt": "list",
         "dd": "list", "table": "table", "tr": "table", "td": "table", "th": "table", "tbody": "table"}

# A made-up page that the model always learns from, so that it is defined without any labelled page.
EXAMPLE = """<html><body><div><a href=/>Home</a></div><ul><li><a href=/a>News</a></li><li><a href=/b>About us</a></li></ul>
<article><h1>How the bridge was built</h1><p>The first stone of the bridge was laid in spring, when the river was low and the
days were long enough.</p><p>It took nine years.</p><ul><li>two hundred masons worked on it, most of them from the
valley</li></ul></article><div><a href=/c>Contact</a> <a href=/d>Terms</a></div></body></html>"""


@dataclass
class Node:
    parent: int
    kind: str
    observed: bool = False  # the markup says that it is furniture
    by_name: bool = False  # and does so by a class, id or role only, or by a form, which may wrap a whole page
    landmark: bool = False
    text: str | None = None  # of a block of text
    looks: tuple[str, ...] = field(default=())


def names_furniture(attributes: str) -> bool:
    """Whether a class, id or role name says furniture, such as "ad-top" but not "has-sidebar"."""
    for names in NAMES.findall(attributes):
        for name in names.strip("\"'").lower().split():
            words = re.findall("[a-z]+", name)
            if words and words[0] not in ("has", "with", "no") and words[-1] not in CONTENT_NAMES \
                    and not FURNITURE_NAMES.isdisjoint(words):
                return True
    return False


def tree(page: str) -> list[Node]:
    """The nodes of a page in page order, the first being the page itself."""
    nodes = [Node(-1, "page")]
    open_elements = [("", 0)]  # name and node
    heads: dict[str, int] = {}  # the first article, main element and title
    text: list[str] = []
    links, linked, in_link = [], 0, False

    def end_block() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            n_words = block.count(" ") + 1
            share = linked / max(1, sum(map(len, text)))
            parent = open_elements[-1][1]
            nodes.append(Node(parent, "block", text=block, looks=(
                "in " + nodes[parent].kind,
                "words " + ("1" if n_words < 5 else "5" if n_words < 15 else "15"),
                "links " + ("none" if share < 0.1 else "some" if share < 0.6 else "most"))))
        text.clear()
        linked = 0

    at, size = 0, len(page)
    while at < size:
        tag = MARKUP.search(page, at)
        stretch = page[at:tag.start() if tag else size]
        text.append(stretch)
        linked += len(stretch) * in_link
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        attributes = tag[3]
        marked = not tag[1] and "=" in attributes and name not in ("html", "body", *LANDMARKS) and names_furniture(attributes)
        if name == "a":
            in_link = not tag[1]
        if name == "br":
            text.append(" ")
        if name in VOID:
            if name == "hr":
                end_block()
            continue
        if tag[1]:
            if name in INLINE and not any(n == name for n, _ in open_elements[-3:]):
                continue
            depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == name), 0)
            if depth or name == "p":
                end_block()
            if depth:
                del open_elements[depth:]
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>|\Z", re.I).search(page, at)
            at = end.end()
            continue
        if name in INLINE and not marked:
            continue
        end_block()
        if name not in INLINE and open_elements[-1][0] == "p":
            open_elements.pop()
        closes = CLOSES.get(name)
        for i in range(len(open_elements) - 1, 0, -1) if closes else ():
            if open_elements[i][0] in closes:
                del open_elements[i:]
                break
            if open_elements[i][0] in BARRIERS:
                break
        parent = open_elements[-1][1]
        landmark = name in LANDMARKS or "articlebody" in attributes.lower()
        header = name == "header" and not any(n in LANDMARKS for n, _ in open_elements)
        kind = "article" if landmark else KINDS.get(name, "other")
        by_tag = header or name in FURNITURE_TAGS
        nodes.append(Node(parent, kind, marked or by_tag, not by_tag or name == "form", landmark, looks=("is " + kind,)))
        if landmark or name == "h1":
            heads.setdefault(name if name in ("main", "h1") else "article", len(nodes) - 1)
        if not attributes.endswith("/") or name in KINDS:
            open_elements.append((name, len(nodes) - 1))
    end_block()
    for at in heads.values():
        while (at := nodes[at].parent) > 0:
            nodes[at].observed &= not nodes[at].by_name
    return nodes


def labels(nodes: list[Node]) -> list[int] | None:
    """The states of a page that marks exactly one article, else None."""
    marked = [i for i, node in enumerate(nodes) if node.landmark and not nodes[node.parent].landmark]
    if len(marked) != 1:
        return None
    states = [AROUND]
    around, at = set(), marked[0]
    while at >= 0:
        at = nodes[at].parent
        around.add(at)
    for i, node in enumerate(nodes[1:], 1):
        above = states[node.parent]
        states.append(FURNITURE if node.observed or above == FURNITURE else ARTICLE if i == marked[0] or above == ARTICLE
                      else AROUND if i in around else FURNITURE)
    return states


def evidence(page: str) -> Counter[tuple[str, int]]:
    """What a labelled page adds to the counts of the model.

    Keys pair a feature, or the parent's state, with the state. The article's own mark is counted once as it is
    and once as any other element, so the model also knows pages without such marks. All pages weigh alike, so a
    thread of a thousand comments doesn't outweigh the articles of others.
    """
    found: Counter[tuple[str, int]] = Counter()
    nodes = tree(page)
    states = labels(nodes) or []
    for node, state in zip(nodes[1:], states[1:]):
        found.update((look, state) for look in node.looks)
        found[f"under {states[node.parent]}", state] += 1
        if node.landmark:
            found["is other", state] += 1
    return Counter({key: n * PAGE_WEIGHT / len(nodes) for key, n in found.items()})


def log_sum(*terms: float) -> float:
    """The logarithm of a sum, from the logarithms of its terms."""
    top = max(terms)
    return top + log(sum([exp(term - top) for term in terms])) if top > -inf else top


class PageModel:
    """Potentials from the counts of labelled pages, as logarithms: products over a long page's nodes leave a float's range."""

    def __init__(self, counts: Counter[tuple[str, int]]):
        counts = counts + evidence(EXAMPLE)
        looks = {name for name, _ in counts if not name.startswith("under ")}
        groups: dict[str, set[str]] = {}
        for name in looks:
            groups.setdefault(name.split()[0], set()).add(name)
        self.looks = {}
        for names in groups.values():
            totals = [sum(counts[name, s] for name in names) + len(names) for s in range(3)]
            for name in names:
                self.looks[name] = tuple(log((counts[name, s] + 1) / totals[s]) for s in range(3))
        joined = [[counts[f"under {above}", s] + 1 for s in range(3)] for above in range(3)]
        joined[ARTICLE][AROUND] = joined[FURNITURE][AROUND] = joined[FURNITURE][ARTICLE] = 0
        self.joined = [tuple(log(n / sum(row)) if n else -inf for n in row) for row in joined]

    def article_shares(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of being in the article."""
        below = []
        for node in nodes:
            a, b, c = (-inf, -inf, 0.0) if node.observed else (0.0, 0.0, 0.0)
            for look in node.looks:
                if look in self.looks:
                    x, y, z = self.looks[look]
                    a, b, c = a + x, b + y, c + z
            below.append((a, b, c))
        below[0] = (0.0, -inf, -inf)
        (aa, ab, ac), (_, bb, bc), (_, _, cc) = self.joined
        sent = [(0.0, 0.0, 0.0)] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):  # up: children come after their parents
            a, b, c = below[i]
            sent[i] = up = (log_sum(aa + a, ab + b, ac + c), log_sum(bb + b, bc + c), cc + c)
            x, y, z = below[nodes[i].parent]
            below[nodes[i].parent] = (x + up[0], y + up[1], z + up[2])
        shares, beliefs = [0.0], [below[0]]
        for i in range(1, len(nodes)):  # down: what the parent believes without this child
            x, y, z = (p - u for p, u in zip(beliefs[nodes[i].parent], sent[i]))
            a, b, c = below[i]
            a, b, c = a + x + aa, b + log_sum(x + ab, y + bb), c + log_sum(x + ac, y + bc, z + cc)
            total = log_sum(a, b, c)
            beliefs.append((a - total, b - total, c - total))
            shares.append(exp(b - total))
        return shares

    def text(self, page: str) -> str:
        """The article's blocks in page order, one per line."""
        nodes = tree(page)
        return "\n".join(node.text for node, share in zip(nodes, self.article_shares(nodes)) if node.text and share > 0.5)


def learned_model(pages: DataFrame, page: str = "html", most_pages: int = 1000) -> PageModel:
    """A model from the labelled ones among at most ``most_pages`` pages, which are fetched for it."""
    counts: Counter[tuple[str, int]] = Counter()
    for row in pages.select(page).head(most_pages):
        counts.update(evidence(row[0] or ""))
    return PageModel(counts)


def main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every row; the text is empty for a null page or one without an article.

    Character references are decoded, white space within a block becomes one space, and nothing is
    shortened. Repeated rows each give a row.
    """
    model = learned_model(pages, page)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(text or "").encode("utf-8", "replace").decode() for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    types = {name: pages.schema[name].dataType.simpleString() for name in (page_id, url)}
    return pages.select(page_id, url, page).mapInArrow(
        extract, f"page_id {types[page_id]}, url {types[url]}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_texts(spark, folder, "pages"))
