"""Main text of web pages by wrappers that are inferred for every host.

The pages of a host are instances of a few templates. A wrapper is their common pattern, a regular
expression without alternatives over elements. The pages are aligned one after the other, element by element
from the top: elements of one kind under the same parent are one repeated group, what only some pages have is
optional, and a text that differs between pages becomes a slot. Text that never changes belongs to the template.

What a page has in its article or main element is its main text, without the menus, headers, adverts and the like
in it. Pages without such an element give all their other text, but for the template's.

Wrappers are rows with one place in the pattern each, and are put together by grouping: each task passes on one
row for each place of a host, so a host with most of the pages needs no task of its own.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.storage import stored

# The share of a host's pages, two at least, on which a text has to stand to belong to the template.
TEMPLATE_SHARE = 0.9

# Elements without content, elements whose content isn't text, and elements that stand inside a line.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
RAW = {"script", "style", "noscript", "template", "iframe", "svg", "math", "object", "canvas", "audio", "video", "title", "textarea", "select"}
# Of these, a page's text goes on after the opening tag if nothing closes them.
RAW_IF_CLOSED = {"noscript", "template", "svg", "math", "object", "canvas", "audio", "video", "select"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# Elements, and names in an element's class, id or role, that mark what isn't main text.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "head"}
ADVERT_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "promo", "sponsor", "sponsored"}
ASIDE_WORDS = ADVERT_WORDS | {
    "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "header", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notices", "popup", "related", "share", "sharing", "sidebar", "social", "subscribe", "widget"}
# Words that may stand beside these in a name without changing what it says.
PLAIN_WORDS = {"", "area", "bar", "block", "bottom", "box", "buttons", "container", "form", "inner", "item", "left", "links", "list", "main", "outer",
               "page", "panel", "right", "section", "site", "slot", "top", "unit", "wrap", "wrapper"}
MAIN = {"article", "main"}
# The names of these elements tell what else the page has, such as "has-sidebar".
UNNAMED = {"html", "body", *MAIN}
# An opening tag that ends an open element of the same or a like kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body", "nav", "aside", "footer", "header", "blockquote", "form"}
NO_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}

# No part gives back what it has matched, so any page is read in one go. A quote opens a value only after "=".
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(>?)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s]++)))?""")
_WORD = re.compile(r"[a-z]*")

OTHER, INSIDE, BESIDE = 0, 1, 2


class Page:
    """The elements of a page in order, and its blocks of text.

    ``kind`` has the tag of each element and the words that mark it as not main text, ``parent`` the element around
    it, ``blocks`` the innermost element and the text of each block.
    """

    def __init__(self, page: str):
        self.kind, self.parent = [""], [0]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._tags, self._count = [0], [""], Counter()
        self._line: list[str] = []
        self._holds_main = {0}
        muted, nested, holder = "", 0, (0, 0)  # an advert within a line: its tag, such tags open, the element around it
        unclosed = set()
        at, end = 0, len(page)
        while at < end:
            found = _TOKEN.search(page, at)
            if not muted:
                self._line.append(page[at:found.start() if found else end])
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            if not found[4]:  # a tag that never ends is text
                self._line.append("" if muted else found[0])
                break
            tag, closing = found[2].lower(), found[1]
            if tag in RAW and not closing:
                over = None if tag in unclosed else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                if over:
                    at = over.end()
                elif tag in RAW_IF_CLOSED:
                    unclosed.add(tag)
                else:
                    at = end
            elif tag == "br":
                self._line.append(" ")
            elif tag in INLINE:
                if tag == muted:
                    nested += -1 if closing else 1
                    muted = muted if nested else ""
                elif not muted and not closing and _names(found[3]) & ADVERT_WORDS:
                    muted, nested, holder = tag, 1, (len(self._open) - 1, self._open[-1])
            elif closing:
                self._finish()
                if self._count[tag]:
                    while self._close() != tag:
                        pass
            else:
                self._finish()
                self._begin(tag, found[3])
            if muted and self._open[holder[0]:holder[0] + 1] != [holder[1]]:
                muted = ""
        self._finish()

    def _finish(self) -> None:
        text = " ".join(html.unescape("".join(self._line)).split())
        self._line.clear()
        if text:
            self.blocks.append((self._open[-1], text))

    def _close(self) -> str:
        self._open.pop()
        tag = self._tags.pop()
        self._count[tag] -= 1
        return tag

    def _begin(self, tag: str, attributes: str) -> None:
        if self._tags[-1] in NO_BLOCKS:
            self._close()
        ends = CLOSES.get(tag, ())
        if any(self._count[t] for t in ends):
            for k in range(len(self._tags) - 1, 0, -1):
                if self._tags[k] in ends:
                    while len(self._tags) > k:
                        self._close()
                    break
                if self._tags[k] in HOLDERS:
                    break
        if tag in VOID:
            return
        words = set() if tag in UNNAMED else _names(attributes)
        if tag == "main" or tag == "article" and not self._count[tag]:
            # What holds the main text isn't beside it. An article within an article is a comment on it.
            for node in reversed(self._open):
                if node in self._holds_main:
                    break
                self._holds_main.add(node)
                self.kind[node] = self.kind[node].split(".")[0]
        self.parent.append(self._open[-1])
        self._open.append(len(self.kind))
        self._tags.append(tag)
        self._count[tag] += 1
        self.kind.append(".".join([tag, *sorted(words)]))

    def places(self) -> list[tuple[int, int]]:
        """For each element its place in the wrapper, and whether it stands inside the article or beside it."""
        out = [(0, OTHER)]
        for k in range(1, len(self.kind)):
            above, where = out[self.parent[k]]
            tag, _, words = self.kind[k].partition(".")
            if words or tag in ASIDE and not (tag == "form" and k in self._holds_main):
                where = BESIDE
            elif tag in MAIN and where == OTHER:
                where = INSIDE
            out.append((xxhash.xxh64_intdigest(self.kind[k], above), where))
        return out


def _names(attributes: str) -> set[str]:
    """The words in class, id and role that mark an element as not main text."""
    out: set[str] = set()
    if "=" in attributes:
        for name, *value in _ATTRIBUTE.findall(attributes):
            if name.lower() in ("class", "id", "role"):
                for one in "".join(value).lower().split():
                    words = set(_WORD.findall(one))
                    if words - PLAIN_WORDS <= ASIDE_WORDS:
                        out |= words & ASIDE_WORDS
    return out


def with_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its id, URL and ``text``.

    A block's white space becomes one blank, and blocks are joined in page order by two line breaks. Null and
    empty pages have an empty text. Pages without a URL count as one host. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
                        F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host"))
    fixed = stored(template_places(host_wrappers(rows)), "templates")
    text = rows.join(fixed, "host", "left").select("id", "url", "html", "fixed").mapInArrow(
        _text_batches, f"id {pages.schema[id_col].dataType.simpleString()}, url {pages.schema[url_col].dataType.simpleString()}, text string")
    return text.withColumnsRenamed({"id": id_col, "url": url_col})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """The wrapper of each ``host`` of pages with the columns host and ``html``: one row for each place of it.

    ``place`` names the element and ``parent`` the one around it, ``kind`` is its tag with the words that mark it as
    not main text. ``host_pages`` and ``pages`` count the host's pages and those that have the element, which is
    optional if they are fewer. ``repeated`` tells whether some page has several, ``texts`` how many pages have text
    directly in it, and ``text`` is the checksum of that text if it never differs, else null.
    """
    parts = pages.select("host", "html").mapInArrow(
        _wrapper_batches, "host string, place long, parent long, kind string, area int, pages long, repeated boolean, texts long, low long, high long")
    whole = parts.groupBy("host", "place").agg(
        F.min("parent").alias("parent"), F.min("kind").alias("kind"), F.min("area").alias("area"), F.sum("pages").alias("pages"),
        F.bool_or("repeated").alias("repeated"), F.sum("texts").alias("texts"),
        F.when(F.min("low") == F.max("high"), F.min("low")).alias("text"))
    whole = stored(whole, "wrappers")
    count = whole.where("place = 0").select("host", F.col("pages").alias("host_pages"))
    return whole.join(count, "host")


def template_places(wrappers: DataFrame) -> DataFrame:
    """The places of each host outside articles whose text belongs to the template, as array ``fixed``.

    A host whose text is the same on all pages has no template text.
    """
    slots = wrappers.where((F.col("area") == OTHER) & (F.col("texts") > 0))
    fixed = F.col("text").isNotNull() & ~F.col("repeated") & (F.col("texts") >= F.greatest(F.lit(2), TEMPLATE_SHARE * F.col("host_pages")))
    return slots.groupBy("host").agg(F.collect_list(F.when(fixed, F.col("place"))).alias("fixed"), F.bool_and(fixed).alias("all")).where(
        "not all and size(fixed) > 0").drop("all")


def _signed(place: int) -> int:
    return place - (1 << 64) if place >> 63 else place


def _wrapper_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wrappers of the pages in this task."""
    found: dict[tuple[str, int], list] = {}
    for batch in batches:
        for host, text in zip(batch.column("host").to_pylist(), batch.column("html")):
            page = Page(text.as_py())
            own: dict[int, list] = {}
            places = page.places()
            for k, (place, area) in enumerate(places):
                if place in own:
                    own[place][4] = True
                else:
                    own[place] = [_signed(places[page.parent[k]][0]), page.kind[k], area, 1, False, 0, None, None]
            for node, line in page.blocks:
                slot, check = own[places[node][0]], zlib.crc32(line.encode())
                slot[5] = 1
                slot[6], slot[7] = (check, check) if slot[6] is None else (min(slot[6], check), max(slot[7], check))
            for place, slot in own.items():
                known = found.setdefault((host, place), slot)
                if known is not slot:
                    known[3] += 1
                    known[4] |= slot[4]
                    known[5] += slot[5]
                    known[6] = min((x for x in (known[6], slot[6]) if x is not None), default=None)
                    known[7] = max((x for x in (known[7], slot[7]) if x is not None), default=None)
            if len(found) > 100_000:
                yield _wrapper_rows(found)
                found = {}
    yield _wrapper_rows(found)


def _wrapper_rows(found: dict[tuple[str, int], list]) -> pa.RecordBatch:
    columns = list(zip(*((host, _signed(place), *slot) for (host, place), slot in found.items()))) or [()] * 10
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                           names=["host", "place", "parent", "kind", "area", "pages", "repeated", "texts", "low", "high"])


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [main_text(text.as_py(), set(fixed.as_py() or ())) for text, fixed in zip(batch.column("html"), batch.column("fixed"))]
        yield pa.record_batch([batch.column("id"), batch.column("url"), pa.array(out, pa.string())], names=["id", "url", "text"])


def main_text(text: str, fixed: set[int]) -> str:
    """The main text of one page, without the text at the ``fixed`` places of its host."""
    page = Page(text)
    places = page.places()
    inside = [line for node, line in page.blocks if places[node][1] == INSIDE]
    return "\n\n".join(inside or [line for node, line in page.blocks if places[node][1] == OTHER and _signed(places[node][0]) not in fixed])
