"""Main text of web pages.

A page is cut into lines, one for each block of text. Elements that by their
name, class or role hold menus, adverts, forms or comments go. What is left may
still repeat the frame of the site, so each page is compared with the pages of the
same host whose URL paths are nearest and whose lines are not all the same. The
longest common subsequence of their lines is frame text and goes.

If the page has an ``article`` or ``main`` element, its main text is inside.
Articles of a site quote the same passages, so a line there is frame text only if
every one of the nearest pages shares it. Pages that share half of the article
carry the same one and do not count.

Pages are range-partitioned and sorted by host and path, so a host of any size
spreads over many tasks and each page finds its neighbour beside it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^<>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^'"<>]|"[^"]*"|'[^']*')*+)>""",
    re.IGNORECASE | re.DOTALL,
)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose text stands apart from the text around it.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Blocks that hold other blocks and are closed by their own end tag.
CONTAINERS = BLOCKS - frozenset("p li dd dt tr hr h1 h2 h3 h4 h5 h6 html body thead tbody tfoot".split())
#: Blocks that hold text and end where the next block starts.
LEAVES = frozenset("p li dd dt h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold main text.
FRAME = frozenset("nav aside footer form head button menu".split())
#: Words in a class, id or role that tell of text beside the article.
FRAME_LABELS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer"
    " menu modal nav navbar navigation newsletter notice notices popup promo related share sidebar social sponsor"
    " sponsored subscribe toolbar".split()
)

#: Different pages that an article is compared with, and how many of them must count to tell frame text.
NEAR, FEWEST = 8, 4
#: Pages that wait for others of their host, at most.
WAITING = 10_000

Line = tuple[str, bool]  # text, inside an article


def _is_frame(name: str, attributes: str, in_article: bool) -> bool:
    if name in FRAME or (name == "header" and not in_article):
        return True
    labels = " ".join(a or b or c for a, b, c in _LABEL.findall(attributes)) if attributes else ""
    return bool(labels) and not FRAME_LABELS.isdisjoint(re.split(r"[^a-z]+", labels.lower()))


def lines_of(page: str) -> list[Line]:
    """Text blocks of a page in order, without those of frame elements."""
    out: list[Line] = []
    open_: list[tuple[str, bool, bool]] = []  # name, frame, article
    text: list[str] = []
    frame = article = leaf = False  # leaf: the current block is frame text by its own label

    def close() -> None:
        if text and not frame and not leaf:
            line = " ".join(html.unescape("".join(text)).split())
            if line:
                out.append((line, article))
        text.clear()

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if name in ("br", "td", "th", "img"):
            text.append(" ")
        elif name in BLOCKS or name in FRAME:
            close()
            leaf = name in LEAVES and not m[2] and _is_frame(name, m[4], article)
            if name not in CONTAINERS and name not in FRAME:
                continue
            if not m[2]:
                if not m[4].endswith("/"):
                    open_.append((name, frame, article))
                    frame = frame or _is_frame(name, m[4], article)
                    article = article or name in ("article", "main")
            elif any(name == x[0] for x in open_):
                while True:
                    ended, frame, article = open_.pop()
                    if ended == name:
                        break
    text.append(page[at:])
    close()
    return out


def common(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    where: dict[str, list[int]] = {}
    for j in range(len(b) - 1, head - 1, -1):
        where.setdefault(b[j], []).append(j)
    ends: list[int] = []  # smallest end in b of a common subsequence of each length
    links: list[tuple] = []
    for i in range(head, len(a)):
        for j in where.get(a[i], ()):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            elif j < ends[k]:
                ends[k], links[k] = j, link
    found, link = set(range(head)), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _repeated(article: list[str], near: list[list[Line]]) -> set[int]:
    """Places of the lines that the articles of all ``near`` pages share."""
    shared: set[int] | None = None
    size, counted = sum(map(len, article)), 0
    for page in near:
        found = common(article, [t for t, inside in page if inside])
        if 2 * sum(len(article[i]) for i in found) >= size:
            continue
        counted += 1
        shared = found if shared is None else shared & found
        if not shared:
            break
    return shared if shared and counted >= FEWEST else set()


def main_text(page: list[Line], near: list[list[Line]]) -> str:
    """What the pages ``near`` (the nearest first) do not share of the article, or of all lines if the page marks none."""
    if lines := [t for t, inside in page if inside]:
        shared = _repeated(lines, near)
    else:
        lines = [t for t, _ in page]
        shared = common(lines, [t for t, _ in near[0]]) if near else set()
    return "\n".join(t for i, t in enumerate(lines) if i not in shared)


def with_neighbours(pages: Iterable[tuple[Any, str | None, list[Line]]]) -> Iterator[tuple[Any, list[Line], list[list[Line]]]]:
    """Each key with its lines and those of up to ``NEAR`` different pages of its host.

    The first is the page before, or for the first page of a host the one
    after. Pages at the start of a host wait until enough different ones are known.
    """
    waiting: list[tuple[Any, list[Line], list[Line] | None]] = []
    recent: list[list[Line]] = []  # different pages of the host
    at: str | None = None
    own: list[Line] = []
    other: list[Line] | None = None

    def near(lines: list[Line], nearest: list[Line] | None) -> list[list[Line]]:
        rest = [x for x in recent if x != lines and x != nearest]
        return [nearest, *rest] if nearest else rest

    for key, host, lines in pages:
        if not lines:
            yield key, lines, []
            continue
        if not recent or host != at:
            yield from ((k, x, near(x, y)) for k, x, y in waiting)
            waiting, recent, at, own, other = [], [lines], host, lines, None
        elif lines != own:
            own, other = lines, own
            if lines not in recent:
                recent = [*recent[-NEAR:], lines]
        waiting.append((key, own, other))
        if len(recent) > NEAR or (len(recent) > 1 and len(waiting) >= WAITING):
            yield from ((k, x, near(x, y)) for k, x, y in waiting)
            waiting = []
    yield from ((k, x, near(x, y)) for k, x, y in waiting)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page.

    Inside a block white space becomes one space and character references are
    decoded; blocks are joined by one line break. Every input row gives one
    output row. A null or empty page gives an empty text; rows without a URL
    form a host of their own; a page without a neighbour keeps all its lines.
    """
    url = F.regexp_replace(F.lower("url"), r"^[a-z]+://|[?#].*$", "")
    keyed = pages.select(
        "page_id",
        "url",
        "html",
        F.substring_index(url, "/", 1).alias("host"),
        F.regexp_extract(url, "/.*", 0).alias("path"),
    )
    by_path = keyed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    key = pages.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cut = (
            ((page_id, url), host, lines_of(page or ""))
            for frame in batches
            for page_id, url, host, page in zip(frame["page_id"], frame["url"], frame["host"], frame["html"], strict=True)
        )
        texts = ((*key, main_text(lines, near)) for key, lines, near in with_neighbours(cut))
        while rows := list(islice(texts, 1000)):
            yield pd.DataFrame(rows, columns=["page_id", "url", "text"])

    return by_path.mapInPandas(run, f"page_id {key}, url string, text string")
