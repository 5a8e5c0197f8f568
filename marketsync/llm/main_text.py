"""Main text of web pages: blocks of text without what a site repeats around them.

A page's text is cut into lines, one for each block element. Pages whose URL paths are close share
their frame (menus, notices, footers) but not their article, so each page is aligned with its
nearest neighbours on the host by the longest common subsequence of lines, and the shared lines are
deleted. Where the markup itself names a region (``article``, ``nav``, ``footer``, a class such as
``sidebar``), the markup decides: frame regions go, and an article keeps lines that a neighbour
shares, such as a quotation or a second copy of the page.
"""

from __future__ import annotations

import html as references
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from marketsync.llm.stored import StoredTables

#: A comment, a declaration, a tag (slash, name, attributes), or what is left of a tag that the page cuts off.
#: A quote opens a value only after an equals sign; possessive parts keep the search linear.
TOKENS = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>|</?[a-zA-Z][^>]*\Z""", re.DOTALL)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is no text of the page.
SILENT = frozenset("script style noscript template title head svg math iframe object canvas video audio select textarea button".split())
#: Elements whose content is raw: tags inside are characters.
RAW = frozenset("script style title textarea iframe noscript".split())
#: Elements that frame the article.
FRAME = frozenset("nav footer aside form menu dialog".split())
ARTICLE = frozenset(["article", "main"])
#: Elements that have no content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Parts of class names, ids and roles that mark a frame region.
FRAME_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer masthead menu "
    "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Names that say which frame regions a wrapper has beside its content.
LAYOUT = re.compile(r"(?:has|with|no|without)-.*|(?:content|main|page|site)-.*-(?:wrap|wrapper|container|inner)")


def names_frame(attributes: str) -> bool:
    """Whether an element's class, id or role names a frame region."""
    if "=" not in attributes:
        return False
    words = (word for found in NAMES.findall(attributes) for word in "".join(found).lower().split() if not LAYOUT.fullmatch(word))
    return any(part in FRAME_NAMES for word in words for part in re.split(r"[^a-z]+", word))


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The page's text blocks in order, each with whether it stands in an article element.

    Frame regions and silent elements are left out, character references decoded, and white space
    inside a block is one space. Elements left open end with the element around them. Inside a line of
    text, names decide nothing. A form or a named region that holds the only article, or all the text of
    the page, is no frame but a wrapper.
    """
    lines = _lines(html, True, False)
    if not any(inside for _, inside in lines) and re.search("<(?:article|main)", html, re.IGNORECASE):
        wrapped = _lines(html, True, True)
        lines = wrapped if any(inside for _, inside in wrapped) else lines
    return lines or _lines(html, False, False)


def _lines(html: str, by_names: bool, unwrap: bool) -> list[tuple[str, bool]]:
    """:func:`page_lines` with frames found by names and forms or not, and with wrappers opened for an article or not."""
    lines: list[tuple[str, bool]] = []
    parts: list[str] = []
    opened: list[str] = []  # non-void, non-inline elements around the current position
    hidden_at = article_at = -1  # depth at which hidden content or the article starts
    wrapper = False  # whether what is hidden may turn out to wrap the article
    at = 0

    def framed(name: str, attributes: str) -> bool:
        if name in FRAME and name != "form" or name == "header" and article_at < 0:
            return True
        if not by_names or name in ("html", "body") or name in ARTICLE and "comment" not in attributes.lower():
            return False
        return name == "form" or names_frame(attributes)

    def close_block() -> None:
        text = " ".join(references.unescape("".join(parts)).split())
        if text:
            lines.append((text, article_at >= 0))
        parts.clear()

    while found := TOKENS.search(html, at):
        if hidden_at < 0 and found.start() > at:
            parts.append(html[at : found.start()])
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "br" and hidden_at < 0:
                parts.append(" ")
            continue
        if hidden_at < 0:
            close_block()
        if found[1]:
            if name in opened:
                depth = len(opened) - 1 - opened[::-1].index(name)
                del opened[depth:]
                hidden_at = -1 if hidden_at >= depth else hidden_at
                article_at = -1 if article_at >= depth else article_at
        elif name not in VOID and not found[3].endswith("/"):
            if name == "p" and opened and opened[-1] == "p":
                opened.pop()
                hidden_at = -1 if hidden_at >= len(opened) else hidden_at
            if unwrap and wrapper and hidden_at >= 0 and name in ARTICLE and not framed(name, found[3]):
                hidden_at = -1
                parts.clear()
            if hidden_at < 0 and (name in SILENT or framed(name, found[3])):
                hidden_at, wrapper = len(opened), name not in SILENT and (name == "form" or name not in FRAME | {"header"})
            elif article_at < 0 and hidden_at < 0 and name in ARTICLE:
                article_at = len(opened)
            opened.append(name)
            if name in RAW:
                end = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
    if hidden_at < 0:
        parts.append(html[at:])
    close_block()
    return lines


def shared_lines(mine: list[str], other: list[str]) -> set[int]:
    """Positions of ``mine`` in a longest common subsequence with ``other``.

    Pairs of equal lines are chained by their positions, so the time follows the number of such
    pairs rather than the product of the lengths.
    """
    places: dict[str, list[int]] = {}
    for j, line in enumerate(other):
        places.setdefault(line, []).append(j)
    ends: list[int] = []  # the least position in other at which a chain of each length ends
    links: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(mine):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    shared, link = set(), links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def main_text(lines: list[tuple[str, bool]], neighbours: list[list[tuple[str, bool]]]) -> str:
    """The lines that stay, with an empty line between them: without those shared with a neighbour,
    unless the markup names an article."""
    if any(inside for _, inside in lines):
        lines = [line for line in lines if line[1]]
    texts = [text for text, _ in lines]
    drop: set[int] = set()
    for other in neighbours:
        if other != lines:  # a second copy of the page says nothing about its frame
            drop |= {i for i in shared_lines(texts, [text for text, _ in other]) if not lines[i][1]}
    return "\n\n".join(text for i, text in enumerate(texts) if i not in drop)


def with_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points) for every page.

    Pages are sorted by host and URL path over all tasks, so a host of any size is spread, and each
    page is compared with the pages just before and after it on its host. The first and last page of
    each task wait until all tasks are done, and then meet their neighbours from the next task. A null
    page counts as empty; without a URL, or alone on its host, a page has no neighbour and its markup
    alone decides. Repeated rows each give a row.
    """
    tables = StoredTables(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    path = F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"), F.xxhash64(html_col).alias("mark"), F.coalesce(html_col, F.lit("")).alias("html"))
    id_type = pages.schema[id_col].dataType.simpleString()
    packed = lambda lines: None if lines is None else "\n".join(f"{'-+'[inside]}{text}" for text, inside in lines)
    unpacked = lambda lines: None if lines is None else [(line[1:], line[0] == "+") for line in lines.split("\n") if line]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                found = pa.array([packed(page_lines(html)) for html in part.column(5).to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[:5], found], names=["id", "url", "host", "path", "mark", "lines"])

    parsed = rows.mapInArrow(parse, f"id {id_type}, url string, host string, path string, mark long, lines string")
    order = ["host", "path", "id", "url", "mark"]
    ordered = parsed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "url", "host", "lines")
    kinds = [to_arrow_type(pages.schema[id_col].dataType), pa.string(), pa.string(), pa.int64(), *[pa.string()] * 4]
    names = ["id", "url", "host", "place", "text", "own", "before", "after"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for *row, found in zip(*(column.to_pylist() for column in batch.columns)):
                yield *row, unpacked(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, before, here, place = [], None, None, 0
        for after in chain(read(batches), [None]):
            if here:
                near = [p[3] if p and here[2] and p[2] == here[2] else None for p in (before, after)]
                if before and after or not here[2]:
                    out.append((*here[:3], place, main_text(here[3], [lines for lines in near if lines is not None]), None, None, None))
                else:
                    out.append((*here[:3], place, None, *map(packed, (here[3], *near))))
                place += 1
            if out and (after is None or len(out) == 500):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)
                out = []
            before, here = here, after

    schema = f"id {id_type}, url string, host string, place long, text string, own string, before string, after string"
    read_pages = ordered.mapInArrow(run, schema).withColumn("task", F.spark_partition_id())
    found = tables.write(read_pages, "pages")

    # Two pages a task, in the order of all pages.
    waiting = Window.partitionBy("host").orderBy("task", "place")
    edges = found.where("own IS NOT NULL").withColumns({"before": F.coalesce("before", F.lag("own").over(waiting)), "after": F.coalesce("after", F.lead("own").over(waiting))})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, *near = (map(unpacked, batch.column(k).to_pylist()) for k in (2, 3, 4))
            texts = [main_text(lines, [other for other in others if other is not None]) for lines, *others in zip(own, *near)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    finished = edges.select("id", "url", "own", "before", "after").mapInArrow(finish, f"id {id_type}, url string, text string")
    every = found.where("own IS NULL").select("id", "url", "text").union(finished)
    return every.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
