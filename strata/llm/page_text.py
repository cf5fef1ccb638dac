"""Main text of web pages by deduction of each host's page template.

Elements that occur in the same pages of a host, equally often in each, form
an equivalence class.  The class of elements found once in nearly every page
is the frame of the template; its nested elements leave slots, and the slot
that holds most of the text outside menus and the like is the content.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.words import slices

#: Elements that are never main text, and those whose content is no markup.
ASIDE = frozenset("nav header footer aside form dialog menu select button iframe object svg template noscript head".split())
RAW = frozenset("script style textarea title xmp noembed".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split())
#: Whole names in a class, id or role that mark an element as no main text.  Parts of names say
#: little: "no-sidebar" and "comments-open" stand on articles.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner sponsored promo cookie cookies consent notice notices newsletter subscribe popup "
    "modal sidebar menu nav navigation navbar breadcrumb breadcrumbs header footer comment comments respond disqus "
    "share sharing social related complementary contentinfo "
    "ad-banner ad-container ad-slot ad-wrapper comment-form comment-list comment-respond comment-section comments-area "
    "comments-section cookie-banner cookie-consent cookie-notice main-menu main-nav main-navigation nav-bar nav-menu "
    "newsletter-signup page-footer related-articles related-posts share-buttons side-bar site-footer site-header site-nav "
    "site-navigation social-links social-share user-comments widget-area".split())
#: Elements that close an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
    "nav ol p pre section table ul".split())
#: A frame element occurs once in at least this share of a host's pages.
MIN_SUPPORT = 0.9
#: The deepest slot with this share of the text is the content.
MIN_TEXT = 0.8

#: A quote opens a value only after an equals sign: it's a letter elsewhere.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _read(page: str) -> list[tuple[str, bool, str | None]]:
    """Pieces of a page in order: the path of the element they stand in,
    whether that is an aside, and the text, or None where a block begins or ends.

    The name of an article, a main element or anything around them makes an
    aside only on a page that has another article, free of such names.
    """
    holders: set[int] = set()  # elements with an aside's name that are or hold an article or main element
    has_other = False
    pieces = []
    for path, (aside, marked), text in _pieces(page):
        if text is _CONTENT_BEGINS:
            if not aside:
                holders.update(marked)
                has_other |= not marked and path == "article"
        else:
            pieces.append((path, aside, marked, text))
    if has_other:
        holders.clear()
    return [(path, aside or not holders.issuperset(marked), text) for path, aside, marked, text in pieces]


_CONTENT_BEGINS = object()


def _pieces(page: str) -> Iterator[tuple[str, tuple[bool, tuple[int, ...]], object]]:
    """As ``_read``, but with whether an element's kind makes it an aside, and
    the places of the elements around it whose names would.  Where an article
    or main element begins, its kind stands for the path."""
    stack: list[tuple[str, str, tuple]] = []  # element, path, aside
    nothing = (False, ())
    at, path, aside = 0, "", nothing
    while at < len(page):
        tag = _TAG.search(page, at)
        end = tag.start() if tag else len(page)
        if end > at:
            yield path, aside, page[at:end]
        if not tag:
            return
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            yield path, aside, None
        elif name == "br":
            yield path, aside, " "
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name in RAW:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = close.end() if close else len(page)
        elif name not in VOID:
            if name in _ENDS_PARAGRAPH:
                depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] not in INLINE), None)
                if depth is not None and stack[depth][0] == "p":
                    del stack[depth:]
            path, aside = stack[-1][1:] if stack else ("", nothing)
            names = " ".join(filter(None, (x for m in _NAMES.findall(tag[3]) for x in m))) if "=" in tag[3] else ""
            if name not in INLINE or names:
                path = f"{path}/{name}.{names}" if names else f"{path}/{name}"
            by_name = name not in ("html", "body") and not ASIDE_NAMES.isdisjoint(names.lower().split())
            aside = (aside[0] or name in ASIDE, (*aside[1], tag.start()) if by_name else aside[1])
            stack.append((name, path, aside))
            if name in ("article", "main"):
                yield name, aside, _CONTENT_BEGINS
        path, aside = stack[-1][1:] if stack else ("", nothing)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Takes ``page_id``, ``url`` and ``html``.  The content is every ``article``
    or ``main`` element of a page; a page without one takes its host's content
    slot, and without that its body.  Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and comments are left out.
    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line feed in page order.

    Returns ``page_id``, ``url`` and ``text`` (empty if there is none, as for
    NULL html), one row for each row.  Pages without a usable url are one host.
    """
    rows = pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string"), _host(F.col("url")).alias("host"))
    slots = content_slots(rows)
    return (rows.join(slots, "host", "left").select("page_id", "url", "html", "slot")
            .mapInArrow(_extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"))


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url.cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1)), F.lit(""))


def content_slots(pages: DataFrame) -> DataFrame:
    """The ``slot`` (an element path) that holds the main text of each ``host``.

    Occurrence vectors are compared by a hash that is combined page by page, so
    a host with very many pages is summed up where its pages are read.
    """
    counted = pages.select("page_id", "html", "host").mapInArrow(
        _count_elements, "host string, path string, pages long, times long, vector long, chars long")
    classes = (counted.groupBy("host", "path").agg(
        F.sum("pages").alias("pages"), F.sum("times").alias("times"), F.bit_xor("vector").alias("vector"), F.sum("chars").alias("chars")))
    # The root path "" is in every page and holds all text.
    root = classes.where("path = ''").select("host", F.col("pages").alias("all_pages"), F.col("chars").alias("all_chars"))
    frame = (classes.where("path <> '' AND times = pages").join(root, "host")
             .where((F.col("pages") >= MIN_SUPPORT * F.col("all_pages")) & (F.col("chars") >= MIN_TEXT * F.col("all_chars")) & (F.col("chars") > 0)))
    # Of the frame's classes take the one in most pages, and its innermost element.
    inner = F.struct("pages", "vector", F.length("path"), "path")
    return frame.groupBy("host").agg(F.max(inner).alias("best")).select("host", F.col("best.path").alias("slot"))


def _count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in slices(batches, "html"):
        found: dict[tuple[str, str], list[int]] = {}
        for page_id, page, host in zip(*(table[c].to_pylist() for c in ("page_id", "html", "host")), strict=True):
            times, chars = {"": 1}, {"": 0}
            last = ""
            for path, aside, text in _read(page or ""):
                if path != last and path.startswith(last) and not aside:
                    times[path] = times.get(path, 0) + 1
                last = path
                if text and not aside and (size := len(text.strip())):
                    chars[path] = chars.get(path, 0) + size
            inside = dict.fromkeys(times, 0)
            for path, size in chars.items():  # text counts for all elements around it
                while True:
                    if path in inside:
                        inside[path] += size
                    if not path:
                        break
                    path = path.rpartition("/")[0]
            for path, n in times.items():
                row = found.setdefault((host, path), [0, 0, 0, 0])
                vector = xxhash.xxh64_intdigest(f"{page_id}:{n}") - (1 << 63)
                row[:] = row[0] + 1, row[1] + n, row[2] ^ vector, row[3] + inside[path]
        keys, values = list(found), list(found.values())
        yield pa.RecordBatch.from_arrays(
            [*(pa.array([k[i] for k in keys], pa.string()) for i in (0, 1)), *(pa.array([v[i] for v in values], pa.int64()) for i in range(4))],
            ["host", "path", "pages", "times", "vector", "chars"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in slices(batches, "html"):
        texts = [_main_text(p, s) if p else "" for p, s in zip(table["html"].to_pylist(), table["slot"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [table["page_id"].combine_chunks(), table["url"].combine_chunks(), pa.array(texts, pa.string())], ["page_id", "url", "text"])


_IN_CONTENT = re.compile(r"/(?:article|main)(?:[./]|\Z)")


def _main_text(page: str, slot: str | None) -> str:
    pieces = list(_read(page))
    named = {path: bool(_IN_CONTENT.search(path)) for path, _, _ in pieces}
    if not any(named[path] and not aside for path, aside, _ in pieces):
        inside = {path: path == slot or path.startswith(f"{slot}/") for path in named} if slot else {}
        named = inside if any(inside.values()) else dict.fromkeys(named, True)
    blocks, block = [], []
    for path, aside, text in [*pieces, ("", False, None)]:
        if text is None:
            if block and (line := " ".join(html.unescape("".join(block)).split())):
                blocks.append(line)
            block = []
        elif not aside and named[path]:
            block.append(text)
    return "\n".join(blocks)


def main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page of a folder, with its length in characters."""
    text = extract_text(spark.read.parquet(f"{source_dir}/pages.parquet"))
    return text.withColumn("n_chars", F.length("text").cast("long"))
