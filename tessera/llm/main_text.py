"""The main text of web pages, by scoring the page's tree.

Every paragraph passes points for its length and commas to the elements
around it, less the share of its characters that are links. The element with
the most points is the article's container; it is kept with those of its
siblings that also look like text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li dt dd td th caption figcaption summary address".split())
BLOCKS = PARAGRAPHS | frozenset("html body article aside center details dialog div dl fieldset figure footer form header hr main menu nav ol section table tbody tfoot thead tr ul".split())
# Elements that never hold the article.
DROPPED = frozenset("head script style noscript template svg math iframe object canvas audio video nav menu footer aside form button select textarea dialog".split())
# Words in an element's class, id or role that mark what surrounds an article.
AROUND = frozenset(
    "ad ads adslot advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Before such a word they say what a layout has beside the article, as in "with-sidebar".
BESIDE = re.compile("(?<![a-z])(?:has|have|hide|no|with|without)[^a-z\\s]+[a-z]+")
# An element of the second kind ends an open one of the first kind.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
COMMAS = re.compile("[,،、，]")


class Page(HTMLParser):
    """Text blocks in page order, and the elements that hold them as ranges of blocks."""

    def __init__(self, dropped: frozenset[str] = DROPPED) -> None:
        super().__init__(convert_charrefs=True)
        self.never = dropped
        self.in_forms = 0  # characters dropped with forms
        self.blocks: list[str] = []
        self.links: list[int] = []
        self.elements: list[dict] = []
        self.open: list[tuple[str, int | None, bool]] = []  # tag, element of a block tag, dropped
        self.text: list[str] = []
        self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        return j  # line numbers aren't needed

    def dropped(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def holder(self) -> int | None:
        return next((e for _, e, _ in reversed(self.open) if e is not None), None)

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            links = min(self.linked, len(text))
            at = self.holder()
            if at is not None:
                points = (1 + len(COMMAS.findall(text)) + len(text) / 100) * (1 - links / len(text))
                if self.elements[at]["tag"] in PARAGRAPHS and self.elements[at]["parent"] is not None:
                    at = self.elements[at]["parent"]
                self.elements[at]["points"] += points
                if (above := self.elements[at]["parent"]) is not None:
                    self.elements[above]["points"] += points / 2
            self.blocks.append(text)
            self.links.append(links)
        self.text, self.linked = [], 0

    def close_from(self, at: int) -> None:
        self.flush()
        for _, element, _ in self.open[at:]:
            if element is not None:
                self.elements[element]["end"] = len(self.blocks)
        del self.open[at:]

    def end_open(self, tags: str, within: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            tag = self.open[i][0]
            if tag in tags.split():
                return self.close_from(i)
            if tag in within.split():
                return None
        return None

    def is_around(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        named = dict(attrs)
        inside = any(t in ("article", "main") for t, _, _ in self.open)
        if tag in self.never or tag == "header" and not inside or "hidden" in named or named.get("aria-hidden") == "true":
            return True
        names = " ".join((named.get(k) or "") for k in ("class", "id", "role")).lower()
        words = set(re.split(r"[^a-z]+", BESIDE.sub(" ", names)))
        if tag in ("html", "body", "main", "article"):
            return tag == "article" and bool(words & {"comment", "comments"})
        return tag in BLOCKS and bool(words & (AROUND - {"header"} if inside else AROUND))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self.end_open("head", "")
        if tag in ENDS:
            self.end_open(*ENDS[tag])
        elif tag in BLOCKS:
            self.end_open("p", "td th table button object")
        if tag in BLOCKS:
            self.flush()
        if tag in VOID:
            if not self.dropped():
                self.text.append(" ")
            return
        dropped = self.dropped() or self.is_around(tag, attrs)
        element = None
        if tag in BLOCKS and not dropped:
            element = len(self.elements)
            self.elements.append({"tag": tag, "parent": self.holder(), "start": len(self.blocks), "end": None, "points": 0.0})
        self.open.append((tag, element, dropped))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag in BLOCKS or self.open[i][2]:
                    self.close_from(i)
                else:
                    del self.open[i]
                return
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                return

    def handle_data(self, data: str) -> None:
        if not self.dropped():
            self.text.append(data)
            if any(t == "a" for t, _, _ in self.open[-4:]):
                self.linked += len(data)
        elif any(t == "form" for t, _, _ in self.open):
            self.in_forms += len(data.strip())


def read(html: str | None, dropped: frozenset[str]) -> Page:
    page = Page(dropped)
    page.feed(re.sub(r"<[a-zA-Z/!?][^<>]*\Z", "", html or ""))  # a tag that breaks off
    page.close()
    page.close_from(0)
    return page


def main_text(html: str | None) -> str:
    """The article's blocks, joined by an empty line; empty if the page has no text.

    Forms are left out, unless most of the page's text lies in one, as where a form wraps the whole page.
    """
    page = read(html, DROPPED)
    if page.in_forms > sum(map(len, page.blocks)):
        page = read(html, DROPPED - {"form"})
    if not page.blocks:
        return ""
    sizes, links = [0, *accumulate(map(len, page.blocks))], [0, *accumulate(page.links)]

    def density(e: dict) -> float:
        return (links[e["end"]] - links[e["start"]]) / max(1, sizes[e["end"]] - sizes[e["start"]])

    scored = [e["points"] * (1 - density(e)) for e in page.elements]
    if not any(scored):
        return "\n\n".join(page.blocks) if not page.elements else ""
    best = max(range(len(scored)), key=scored.__getitem__)
    at: int | None = best
    while at is not None and page.elements[at]["tag"] not in ("article", "main"):
        at = page.elements[at]["parent"]
    kept = page.elements[best if at is None else at]
    least = max(3.0, scored[best] / 5)
    ranges = [kept] + [
        e for e, points in zip(page.elements, scored, strict=True)
        if e is not kept and kept["parent"] is not None and e["parent"] == kept["parent"] and density(e) < 0.25
        and (points >= least or e["tag"] in PARAGRAPHS and kept["tag"] not in ("article", "main"))
    ]
    chosen = sorted({i for e in ranges for i in range(e["start"], e["end"])})
    return "\n\n".join(page.blocks[i] for i in chosen)


def with_main_text(pages: DataFrame, html: str, text: str = "text") -> DataFrame:
    """Replace the column `html` by the main text, in `text`; every row and other column stays.

    A null page counts as empty. A column already called `text` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    packed = pages.select(F.struct(*kept).alias("row"), F.col(html).alias("html"))
    schema = f"row {packed.schema['row'].dataType.simpleString()}, text string"

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("row"), texts], ["row", "text"])

    return packed.mapInArrow(extract, schema).select("row.*", F.col("text").alias(text))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages, "html").withColumn("n_chars", F.length("text").cast("long"))
