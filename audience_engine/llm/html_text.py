"""Main text of web pages by minimum-cut labelling.

A page is a list of text blocks.  A small linear classifier of tags, class
names, length and link density gives each block a cost for either label; these are the
capacities from the source (content) and to the sink (boilerplate).  Blocks
that follow each other, or share a parent element, are tied by smoothness
edges.  The minimum cut is the cheapest labelling of the whole page, so that
a plain block inside an article stays and one between menus goes.

Names tell little about elements around the whole article (a body may have the
class has-sidebar), so the element that holds it outweighs all around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from audience_engine.llm.words import text_pieces

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)(?=[\s/>])"
    # A self-closed element holds nothing; a slash that ends an unquoted value doesn't close.
    r"""(?:(?:\s++[^\s=>"'/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+)*+\s*+/>|[^>]*>.*?(?:</\1\s*>|\Z))"""
    # Quotes count after an equals sign only, as in <p title=it's>.
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>|<[!?][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
# Elements that stand inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an element of the same kind closes.
SIBLINGS = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
BOILERPLATE_TAGS = set("nav footer aside form button dialog menu header".split())
CONTENT_TAGS = {"article", "main"}
# Elements around the whole page, whose names describe all of it.
PAGE_TAGS = {"html", "head", "body"}
# Words in class, id and role that name parts beside the main text.
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright "
    "disqus footer form login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo "
    "related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
CONTENT_NAMES = set("article articlebody content entry main post story".split())
# Costs: of a boilerplate element around a block, of a content element, of links, for plain text, and for a long text.
WEIGHTS = {"boilerplate": -12.0, "content": 5.0, "links": -4.0, "plain": 0.5, "prose": 6.0}
# Characters outside links that make a text long; shorter ones count in proportion.
LONG_TEXT = 1000
ADJACENT, SAME_PARENT = 0.3, 1.0
SPACES = re.compile(r"\s+")


def element_names(attributes: str) -> set[str] | None:
    """The names in an element's class, id and role; None for a hidden element.

    Of a compound like site-footer, "-footer" is listed too: its last word
    tells what the element is, the others tell of what kind (share-price).
    """
    names: set[str] = set()
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        value = value.strip("\"'").lower()
        if name.lower() == "hidden" or name.lower() == "aria-hidden" and value == "true" or (
                name.lower() == "style" and "display:none" in value.replace(" ", "")):
            return None
        if name.lower() != "style":
            names.update(value.split())
            names.update("-" + re.split("[-_]+", name)[-1] for name in value.split() if re.search("[-_]", name))
    return names


def element_score(tag: str, names: set[str] | None, inside: float) -> float:
    """What an element says about the blocks in it, given what its ancestors say."""
    if tag in PAGE_TAGS:
        return 0.0
    # The heading of an article may stand in a header element of its own.
    if names is None or tag in BOILERPLATE_TAGS and not (tag == "header" and inside > 0):
        return WEIGHTS["boilerplate"]
    # Blog software lists an article's topics and settings in its class, as in category-social.
    words = names if tag in CONTENT_TAGS else names | {name[1:] for name in names if name[0] == "-"}
    if words & BOILERPLATE_NAMES:
        return WEIGHTS["boilerplate"]
    return WEIGHTS["content"] if tag in CONTENT_TAGS or words & CONTENT_NAMES else 0.0


def article_of(elements: list[tuple[str, set[str] | None, int]], sizes: list[int]) -> int:
    """The element that holds the article, 0 if none does.

    ``elements`` are (tag, names, parent) in page order and ``sizes`` the
    characters outside links in each one's own blocks.  Of the content elements
    the one with most text counts, or the innermost in it with over half of
    that.  Article and main elements go before those that only have such a name.
    """
    sizes, last = list(sizes), list(range(len(elements)))
    hidden = [False] * len(elements)
    for k in range(1, len(elements)):
        tag, names, parent = elements[k]
        hidden[k] = hidden[parent] or names is None and tag not in PAGE_TAGS
    for k in range(len(elements) - 1, 0, -1):
        parent = elements[k][2]
        last[parent] = max(last[parent], last[k])
        sizes[parent] += 0 if hidden[k] else sizes[k]
    found = [k for k in range(1, len(elements)) if not hidden[k] and sizes[k] and element_score(*elements[k][:2], 0.0) > 0]
    most = max((sizes[k] for k in found), default=0)
    found = [k for k in found if elements[k][0] in CONTENT_TAGS and 2 * sizes[k] > most] or found
    best = max(found, key=sizes.__getitem__, default=0)
    for k in found:
        if best < k <= last[best] and 2 * sizes[k] > sizes[best]:
            best = k
    return best


def element_scores(elements: list[tuple[str, set[str] | None, int]], sizes: list[int]) -> list[float]:
    """What each element and its ancestors say about the blocks in it."""
    around, k = set(), article_of(elements, sizes)
    while k:
        k = elements[k][2]
        around.add(k)
    scores = [0.0] * len(elements)
    for k in range(1, len(elements)):
        tag, names, parent = elements[k]
        own = element_score(tag, names, scores[parent]) if scores[parent] >= 0 else 0.0
        scores[k] = scores[parent] + (max(own, 0.0) if k in around else own)
    return scores


def text_blocks(page: str) -> list[tuple[str, float, int]]:
    """(text, content score, parent element) of each block in page order."""
    blocks, text, linked, at = [], [], 0, 0
    elements, sizes, stack, opened = [("", set(), 0)], [0], [("", 0)], Counter()
    # A tag that never ends goes to the end of the page.
    page += ">"

    def flush() -> None:
        nonlocal linked
        whole = SPACES.sub(" ", html.unescape("".join(text))).strip()
        if whole:
            share = min(1.0, linked / len(whole))
            sizes[stack[-1][1]] += round(len(whole) * (1 - share))
            blocks.append((whole, share, stack[-1][1], next(e[1] for e in reversed(stack) if e[0] not in SIBLINGS and e[0] not in INLINE)))
        text.clear()
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        if any(e[0] == "a" for e in stack[-4:]):
            linked += len(piece)

    for token in TOKEN.finditer(page):
        if token.start() > at:
            add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            text.append(" ")
        if token[2]:
            # An end tag without an open element says nothing.
            while opened[tag] and stack[-1][0] != tag:
                opened[stack.pop()[0]] -= 1
            if opened[tag]:
                opened[stack.pop()[0]] -= 1
        elif tag not in VOID:
            if tag not in INLINE:
                # A block ends inline elements left open, and its unclosed predecessor.
                while stack[-1][0] in INLINE or stack[-1][0] == "p" or tag in SIBLINGS and stack[-1][0] == tag:
                    opened[stack.pop()[0]] -= 1
            elements.append((tag, element_names(token[4]), stack[-1][1]))
            sizes.append(0)
            stack.append((tag, len(elements) - 1))
            opened[tag] += 1
    add(page[at:-1])
    flush()
    scores = element_scores(elements, sizes)

    def said(whole: str, share: float) -> float:
        return WEIGHTS["plain"] + WEIGHTS["links"] * share + WEIGHTS["prose"] * min(len(whole) * (1 - share) / LONG_TEXT, 1.0)

    return [(whole, scores[k] + said(whole, share), parent) for whole, share, k, parent in blocks]


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in the cheapest cut.

    A positive score is the capacity from the source, a negative one that to
    the sink.  Flow runs along shortest paths, level by level.
    """
    room, links = [], [[] for _ in scores]
    for a, b, capacity in edges:
        links[a].append((b, len(room)))
        links[b].append((a, len(room) + 1))
        room += [capacity, capacity]
    supply = list(scores)
    while True:
        level = [0 if s > 1e-9 else -1 for s in supply]
        queue, reached = deque(k for k, v in enumerate(level) if not v), False
        while queue:
            node = queue.popleft()
            for other, edge in links[node]:
                if room[edge] > 1e-9 and level[other] < 0:
                    level[other] = level[node] + 1
                    reached |= supply[other] < -1e-9
                    queue.append(other)
        if not reached:
            return [v >= 0 for v in level]
        tried = [0] * len(scores)
        for source in [k for k, v in enumerate(level) if not v]:
            path = [(source, -1)]
            while path and supply[source] > 1e-9:
                node = path[-1][0]
                if supply[node] < -1e-9:
                    flow = min([supply[source], -supply[node], *(room[e] for _, e in path[1:])])
                    supply[source] -= flow
                    supply[node] += flow
                    for _, edge in path[1:]:
                        room[edge] -= flow
                        room[edge ^ 1] += flow
                    path = path[:1]
                elif tried[node] == len(links[node]):
                    path.pop()
                    if path:
                        tried[path[-1][0]] += 1
                else:
                    other, edge = links[node][tried[node]]
                    if room[edge] > 1e-9 and level[other] == level[node] + 1:
                        path.append((other, edge))
                    else:
                        tried[node] += 1


def main_text(page: str) -> str:
    """The content blocks of a page, one to a line."""
    blocks = text_blocks(page)
    edges, latest = [], {}
    for k, (_, _, parent) in enumerate(blocks):
        if k:
            edges.append((k - 1, k, ADJACENT))
        if parent in latest:
            edges.append((latest[parent], k, SAME_PARENT))
        latest[parent] = k
    return "\n".join(b[0] for b, keep in zip(blocks, minimum_cut([b[1] for b in blocks], edges)) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for each row of (page_id, url, html).

    A null page counts as empty; a page without main text gives an empty text.
    Rows repeat as they come.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "html"):
            texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
