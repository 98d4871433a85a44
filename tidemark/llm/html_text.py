"""Main text of web pages: page structure, and differences between pages that are neighbours by URL."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import chain, zip_longest
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import slices

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*+"|'[^']*+')[^>"']*+)*+)(?:>|\Z)|<[/!?a-zA-Z][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

# Elements whose content is no markup; all of it is left out.
RAW = frozenset("script style title textarea noscript template iframe svg noembed noframes xmp math object".split())
# Elements that never hold the article's text.
ASIDE = frozenset("nav header footer aside form menu dialog select button head fieldset".split())
# The same by the name a site gives to a block: words of its class, id or role.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts adsense banner breadcrumb breadcrumbs comment comments consent contentinfo"
    " cookie cookies dialog disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter"
    " notice notices pager pagination popup promo promoted promotion related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar widget complementary alert".split()
)
# A name that begins so tells how a wrapper is laid out, as "no-sidebar" does, and not what it holds.
LAYOUT_NAMES = frozenset("no not with without has have".split())
MAIN = frozenset(["article", "main"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; every other one begins a new line.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
# Pages on either side that tell which lines are the site's: those that most of them have.
NEARBY = 8
# Two pages that share more than this part of their text, beyond the site's lines, are copies and keep it.
COPY_SHARE = 0.5
# If most nearby pages have more than this part of a page's text, they are copies of it, and none of it is the site's.
SITE_SHARE = 0.9


@dataclass
class Page:
    """A page's lines outside menus and the like; ``main`` tells which of them its article element holds."""

    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[str] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)


def read_lines(html: str) -> tuple[list[str], list[bool]]:
    """Lines of text outside of page furniture, and whether each lies in the declared article."""
    lines: list[str] = []
    main: list[bool] = []
    words: list[str] = []
    # Open elements: name, whether its content is left out, whether it is the article's.
    stack: list[tuple[str, bool, bool]] = [("", False, False)]

    def close_line() -> None:
        if line := " ".join("".join(words).split()):
            lines.append(line)
            main.append(stack[-1][2])
        words.clear()

    at = 0
    while found := TAG.search(html, at):
        if not stack[-1][1]:
            words.append(unescape(html[at : found.start()]))
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name not in ("span", "a") or found[1] or not _is_aside(name, found[3]):
                continue
        close_line()
        if found[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), 0)
            if depth:
                del stack[depth:]
        elif name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif name not in VOID and not found[3].endswith("/"):
            _, left_out, inside = stack[-1]
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack[-1][0] == name:
                stack.pop()  # these end where the next one begins
                _, left_out, inside = stack[-1]
            aside = name in ASIDE or name not in ("html", "body") and _is_aside(name, found[3])
            if name in MAIN and not aside and not any(main) and not any(e[0] in ASIDE for e in stack):
                left_out = False  # a wrapper's name, such as "sidebar-left", doesn't hide the article
            stack.append((name, left_out or aside, inside or name in MAIN and not aside))
    if not stack[-1][1]:
        words.append(unescape(html[at:]))
    close_line()
    return lines, main


def _is_aside(name: str, attributes: str) -> bool:
    if "=" not in attributes:
        return False
    names = " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower()
    return any(
        (parts := re.split("[-_:]", word))[0] not in LAYOUT_NAMES and not ASIDE_NAMES.isdisjoint(parts[:1] + parts[-1:])
        for word in names.split()
    )


def shared_lines(one: list[str], other: list[str]) -> set[int]:
    """Indexes of ``one`` on a longest common subsequence of both lists.

    Each row of the table is one integer with a bit per line of ``other``, so
    a row costs a few operations on whole words.
    """
    places: dict[str, int] = {}
    for k, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << k
    full = (1 << len(other)) - 1
    rows = [full]
    for line in one:
        row, match = rows[-1], places.get(line, 0)
        rows.append(((row + (row & match)) | (row & ~match)) & full)
    found, k = set(), len(other)
    # A zero bit k in row i means that line k of other adds one to the common length of the first i lines.
    for i in range(len(one), 0, -1):
        gained = ~rows[i] & full & ((1 << k) - 1)
        if not gained:
            break
        last = gained.bit_length() - 1
        if rows[i - 1] >> last & 1:
            found.add(i - 1)
            k = last
    return found


def repeated_lines(page: Page, near: list[Page]) -> set[int]:
    """Indexes of the page's lines that belong to its site, from pages of the same host, the closest first.

    Lines that most of the further pages have are the site's. What the page
    shares with its nearest neighbour beyond them is a menu of their section,
    or, if it is most of the page's remaining text, an article that both hold.
    """
    nearest = max(near, key=lambda other: len(commonprefix([other.path, page.path])))
    further = [other for other in near if other is not nearest]
    own = set(page.lines)
    times = Counter(line for other in further for line in own.intersection(other.lines))
    site = {k for k, line in enumerate(page.lines) if 2 * times[line] > len(further)}

    def size(found: set[int]) -> int:
        return sum(len(page.lines[k]) for k in found)

    total = sum(map(len, page.lines))
    if size(site) > SITE_SHARE * total:
        site = set()
    beyond = shared_lines(page.lines, nearest.lines) - site
    return site if size(beyond) > COPY_SHARE * (total - size(site)) else site | beyond


def main_text(page: Page, neighbours: list[Page]) -> str:
    """The page's declared article, or else its lines without those that belong to its site."""
    if any(page.main):
        return " ".join(line for line, main in zip(page.lines, page.main, strict=True) if main)
    near = [other for other in neighbours if other.host == page.host and page.host]
    repeated = repeated_lines(page, near) if near else set()
    return " ".join(line for k, line in enumerate(page.lines) if k not in repeated)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pages() -> Iterator[Page]:
        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                lines, main = read_lines(row["html"] or "")
                yield Page(row["page_id"], row["url"], row["host"], row["path"], lines, main)

    def rows() -> Iterator[tuple]:
        before: deque[Page] = deque(maxlen=NEARBY)
        after: deque[Page] = deque()
        for page in chain(pages(), [None] * NEARBY):
            after.append(page)
            if len(after) > NEARBY and (current := after.popleft()):
                pairs = zip_longest(reversed(before), after)
                yield current.page_id, current.url, main_text(current, [other for pair in pairs for other in pair if other])
                before.append(current)

    ready: list[tuple] = []
    size = 0
    for row in rows():
        ready.append(row)
        size += len(row[2])
        if size > 1 << 20:
            yield _batch(ready)
            ready, size = [], 0
    if ready:
        yield _batch(ready)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, urls, found = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(found, pa.string()),
         pa.array(map(len, found), pa.int64())],
        ["page_id", "url", "text", "n_chars"],
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html).

    Pages are sorted by host and path, so that neighbours by URL meet in one
    task and a large host spreads over many. A page that declares an article or
    main element gives the text inside, even if other pages have it too. From
    others, lines that most nearby pages of the host have are deleted. Then the
    page is aligned with the nearer of its two neighbours by the longest common
    subsequence of their lines, and the lines they share are deleted, unless
    they are most of what is left: then the pages are copies. Menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments go by their element or name.

    White space in a line becomes one space, and lines are joined by one. Null
    html gives an empty text. A page without a host has no neighbours; nor has
    a page whose neighbours lie in other tasks' ranges. Repeated rows come back
    each, an empty table gives an empty result, and further columns are ignored.
    """
    address = F.coalesce("url", F.lit(""))
    placed = pages.select(
        F.col("page_id").cast("long"), "url", "html",
        F.lower(F.regexp_extract(address, r"^[^/?#]*//([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^[^/?#]*//[^/?#]*([^?#]*)", 1).alias("path"),
    )
    order = ["host", "path", "page_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
