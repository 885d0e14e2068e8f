"""Main text of web pages by wrapper induction over the pages of each host.

The DOM trees of a host's pages are laid over each other by simple tree matching, which
finds the largest set of matching nodes that keeps their order. The result, the host's
wrapper, counts for each node the pages that have it and the blocks of text that they have
there. Blocks that nearly all pages repeat are template; what varies is content. Only marks
that say what an element is for tell a menu or a reader's comment, which vary as well, from
the article: these are left out too, unless the article itself lies inside them.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import fresh_name, steps, stored
from quarry.llm.url_rules import host_of

#: A comment or declaration, an element whose content is no text, or a tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|template|noscript|textarea|svg|iframe|select|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")

#: Elements that never have content, elements inside a line of text, and those that end an open paragraph.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var br img wbr".split()
)
#: Elements, and whole class names, ids and roles, that mark the frame around an article.
_FRAME_TAGS = frozenset("head nav footer aside form button dialog menu".split())
_FRAME_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies "
    "disqus footer form header menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promotion related replies search share sharing sidebar social sponsored subscribe toolbar widget".split()
)
#: Elements that such names can mark; on a heading or paragraph they mean something else.
_CONTAINERS = frozenset("div section ul ol dl table header details figure".split())
_ARTICLE_NAMES = frozenset(("article", "main"))
#: What an article has and its frame hasn't.
_LANDMARKS = frozenset(("article", "main", "h1"))


class Node:
    """An element: its tag, its names, its own blocks of text, and its children.

    Names can differ from page to page, so only tags are matched between pages.
    """

    __slots__ = ("tag", "names", "blocks", "children")

    def __init__(self, tag: str, names: frozenset[str] = frozenset()):
        self.tag, self.names = tag, names
        self.blocks: list[tuple[int, str]] = []
        self.children: list[Node] = []


def parse(page: str) -> Node:
    """The tree of a page's block elements, each with its blocks of text and their order.

    Elements that are never closed end where an element around them ends; a new block ends
    an open paragraph, as browsers have it.
    """
    root = Node("")
    stack, text, order, at = [root], [], 0, 0

    def flush() -> None:
        nonlocal order
        if text:
            block = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            if block:
                stack[-1].blocks.append((order, block))
                order += 1
            text.clear()

    for found in _MARKUP.finditer(page):
        text.append(page[at : found.start()])
        at = found.end()
        if found[3] is None:
            continue
        closing, tag = found[2], found[3].lower()
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            continue
        flush()
        if closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        if stack[-1].tag == "p" or (tag == "li" and stack[-1].tag == "li"):
            stack.pop()
        names = " ".join(filter(None, (x for m in _NAMES.findall(found[4] or "") for x in m))).lower() if found[4] else ""
        node = Node(tag, frozenset(names.split()))
        stack[-1].children.append(node)
        if tag not in _VOID and not (found[4] or "").endswith("/"):
            stack.append(node)
    text.append(page[at:])
    flush()
    return root


def is_article(node: Node) -> bool:
    return node.tag in _ARTICLE_NAMES or bool(node.names & _ARTICLE_NAMES)


def landmarks(node: Node) -> int:
    """The articles and main headings in an element."""
    return (node.tag in _LANDMARKS) + sum(map(landmarks, node.children))


def letters(node: Node) -> int:
    return sum(len(block) for _, block in node.blocks) + sum(map(letters, node.children))


def content(page: Node) -> list[tuple[int, str, str]]:
    """``(place, path, text)`` of a page's blocks outside its frame.

    An element marked as frame isn't if it holds the whole article: all of the page's
    landmarks, or most of its text where it has none. If the page marks articles, only these
    are taken.
    """
    marks, size = landmarks(page), letters(page)
    found: list[tuple[bool, tuple[int, str, str]]] = []

    def is_frame(node: Node, in_article: bool) -> bool:
        named = node.tag in _CONTAINERS and not node.names.isdisjoint(_FRAME_NAMES)
        if not (named or node.tag in _FRAME_TAGS or (node.tag == "header" and not in_article)):
            return False
        return node.tag == "head" or (landmarks(node) < marks if marks else 2 * letters(node) <= size)

    def collect(node: Node, path: str, in_article: bool) -> None:
        in_article = in_article or is_article(node)
        found.extend((in_article, (place, path, block)) for place, block in node.blocks)
        for child in node.children:
            if not is_frame(child, in_article):
                collect(child, f"{path}/{child.tag}", in_article)

    collect(page, "", False)
    any_article = any(marked for marked, _ in found)
    return sorted(block for marked, block in found if marked or not any_article)


# A wrapper node is a list: tag, pages that have it, how many of them have which blocks of
# text there (by digest), and children.
TAG, PAGES, TEXTS, CHILDREN = range(4)
#: Nodes and texts that fewer than one in so many pages have are dropped from a wrapper,
#: which so stays as small as a few pages, however many it is learnt from.
RARE = 16
#: Wrappers of one host that one task lays over each other.
FAN_IN = 200


def digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=12).hexdigest()


def wrapper_of(node: Node) -> list[Any]:
    """A page's own wrapper; equal neighbours, such as an article's paragraphs, become one node."""
    children: list[list[Any]] = []
    for child in node.children:
        one = wrapper_of(child)
        if children and children[-1][TAG] == one[TAG]:
            merge(children[-1], one, repeated=True)
        else:
            children.append(one)
    return [node.tag, 1, {digest(block): 1 for _, block in node.blocks}, children]


def merge(a: list[Any], b: list[Any], repeated: bool = False) -> None:
    """Lay wrapper ``b`` over ``a``, which has the same tag.

    If they are ``repeated`` nodes of one page, that page has the blocks of both.
    """
    if repeated:
        a[TEXTS] |= b[TEXTS]
    else:
        a[PAGES] += b[PAGES]
        for text, pages in b[TEXTS].items():
            a[TEXTS][text] = a[TEXTS].get(text, 0) + pages
    a[CHILDREN] = _merge_children(a[CHILDREN], b[CHILDREN], repeated)


def _merge_children(a: list[list[Any]], b: list[list[Any]], repeated: bool) -> list[list[Any]]:
    if [x[TAG] for x in a] == [x[TAG] for x in b]:
        for x, y in zip(a, b, strict=True):
            merge(x, y, repeated)
        return a
    best = _matching(a, b)
    out, i, j = [], len(a), len(b)
    while i or j:
        if i and j and a[i - 1][TAG] == b[j - 1][TAG] and best[i][j] > max(best[i - 1][j], best[i][j - 1]):
            i, j = i - 1, j - 1
            merge(a[i], b[j], repeated)
            out.append(a[i])
        elif i and (not j or best[i - 1][j] >= best[i][j - 1]):
            i -= 1
            out.append(a[i])
        else:
            j -= 1
            out.append(b[j])
    return out[::-1]


def _matching(a: list[list[Any]], b: list[list[Any]]) -> list[list[int]]:
    """Simple tree matching: most nodes that any two starts of both lists can share in order."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            same = 1 + (_matching(x[CHILDREN], y[CHILDREN])[-1][-1] if x[CHILDREN] and y[CHILDREN] else 0) if x[TAG] == y[TAG] else 0
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + same)
    return best


def pruned(node: list[Any], pages: int) -> list[Any]:
    """The wrapper without what hardly any of its ``pages`` have."""
    texts = {text: n for text, n in node[TEXTS].items() if n * RARE >= pages}
    return [node[TAG], node[PAGES], texts, [pruned(x, pages) for x in node[CHILDREN] if x[PAGES] * RARE >= pages]]


#: Pages that must have a block, and their least share among those with the node, for it to be template.
ENOUGH_PAGES, TEMPLATE_SHARE = 3, 0.9
#: If more characters than this, and most of a page's content, repeat on all pages, the pages
#: are copies of each other, and nothing is template.
COPIED = 200


def template_of(wrapper: list[Any]) -> list[str]:
    """The template's blocks: path and digest of each text that nearly all pages have there."""
    out: list[str] = []

    def look(nodes: list[list[Any]], path: str, pages: int) -> None:
        pages = min(pages, sum(node[PAGES] for node in nodes))
        texts, children = Counter(), {}
        for node in nodes:  # siblings of one path, which differ in their neighbours
            texts.update(node[TEXTS])
            for child in node[CHILDREN]:
                children.setdefault(child[TAG], []).append(child)
        out.extend(f"{path} {text}" for text, n in texts.items() if n >= max(ENOUGH_PAGES, TEMPLATE_SHARE * pages))
        for tag, same in children.items():
            look(same, f"{path}/{tag}", pages)

    look([wrapper], "", wrapper[PAGES])
    return sorted(out)


def main_text(page: str, template: list[str]) -> str:
    """The page's content without the host's template, a block per line."""
    left_out = set(template)
    blocks = content(parse(page))
    own = [text for _, path, text in blocks if f"{path} {digest(text)}" not in left_out] if left_out else [x[2] for x in blocks]
    copied = sum(len(text) for _, _, text in blocks) - sum(map(len, own))
    if not own or copied > max(COPIED, sum(map(len, own))):
        own = [text for _, _, text in blocks]
    return "\n".join(own)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, by a wrapper learnt from all pages of its host.

    Returns ``id``, ``url`` and ``text``. Character references are decoded, white space
    within a block becomes one space, and blocks are joined by newlines in page order. Null
    and empty pages give an empty text. Pages without a host form a group of their own.
    Repeated rows each have their text, and count as pages of their own.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("host", host_of(F.col("url")))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts: dict[str, list[Any]] = {}
            for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                one = wrapper_of(parse(page))
                if host in hosts:
                    merge(hosts[host], one)
                else:
                    hosts[host] = one
            small = [json.dumps(pruned(w, w[PAGES])) for w in hosts.values()]
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(small, pa.string())], ["host", "wrapper"])

    def combine(table: pa.Table) -> pa.Table:
        first, *others = (json.loads(text.as_py()) for text in table.column("wrapper"))
        for other in others:
            merge(first, other)
        return pa.table({"host": table.column("host")[:1], "wrapper": [json.dumps(pruned(first, first[PAGES]))]})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [template_of(json.loads(w)) for w in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["host", "template"])

    wrappers = stored(rows.select("host", "html").mapInArrow(learn, "host string, wrapper string"), "page_wrappers")
    most = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while most > 1:  # hosts with very many pages take several rounds
        most = -(-most // FAN_IN)
        part = F.pmod(F.xxhash64("wrapper"), F.lit(most)).alias("part")
        wrappers = stored(wrappers.groupBy("host", part).applyInArrow(combine, "host string, wrapper string"), "host_wrappers")
    templates = stored(wrappers.mapInArrow(finish, "host string, template array<string>"), "templates")

    @F.arrow_udf("string")
    def texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array(map(main_text, pages.to_pylist(), templates.to_pylist()), pa.string())

    return rows.join(templates, "host").select("id", "url", texts("html", "template").alias("text"))
