"""Main text of web pages, found through the template that the pages of a host share.

Every structural element of a page has a role: the path of elements that leads
to it. Roles that occur in the same pages equally often share an occurrence
vector and form an equivalence class. Classes whose roles stand once in a page,
in most pages of the host, nest into its template; all other elements are what
fills the template's slots. The smallest element of the template around all text
is the article, and each page gives the blocks that lie there. Elements that are
boilerplate by their own name (menus, forms, adverts, comments, ...) are left
out wherever they stand, unless only a class, id or role says so and the element
carries most of the host's text.

Vectors are compared by a sum of hashes, one for each page, which adds up over
any number of tasks: pages of one host never have to meet in one place.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import by_batch, hinted, map_batches, stored

#: Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|select|button|canvas"
#: Elements that can hold the article or boilerplate; their path is a role.
STRUCTURE = {"body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "dialog", "menu", "center", "table", "figure", "details", "fieldset"}
#: Elements before and after which a new block of text begins.
BLOCKS = STRUCTURE | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "tr", "td", "th", "caption", "blockquote", "pre", "hr", "address", "figcaption", "summary", "hgroup", "legend", "option", "html", "head"
}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
#: Words that name boilerplate as a whole class, id or role.
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "comment", "comments", "disqus", "replies", "respond", "responses", "discussion", "discussions", "sidebar", "aside", "hint", "hints", "notice", "notices", "notification", "cookie", "cookies", "consent", "gdpr", "alert",
    "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "masthead", "widget", "related", "recommended",
    "share", "sharing", "social", "newsletter", "subscribe", "signup", "login", "popup", "modal", "overlay", "pagination", "toolbar",
}
#: Words that say where or in what form such an element stands, as in "sidebar-left" or "share-buttons".
FORM_WORDS = {
    "area", "bar", "block", "body", "bottom", "box", "button", "buttons", "container", "div", "form", "global", "icons", "inner", "item", "items", "left", "link", "links", "list",
    "main", "outer", "page", "panel", "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "top", "unit", "wrap", "wrapper",
    "count", "reader", "readers", "thread", "user", "users", "visitor",
}

#: A quote opens a value only right after the equals sign, and only if it is closed somewhere.
ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
#: A self-closed svg is empty; in HTML no other element of RAW can close itself.
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<svg(?=[\s/]){ATTRIBUTES}(?<=/)>|<({RAW})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)({ATTRIBUTES})>|<[a-z/!?][^>]*>""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@lru_cache(maxsize=100_000)
def names_boilerplate(name: str) -> bool:
    """Whether a class, id or role consists of boilerplate words and words of form alone."""
    words = set(re.findall(r"[^\W\d_]+", name))
    return not words.isdisjoint(BOILERPLATE_WORDS) and words <= BOILERPLATE_WORDS | FORM_WORDS


class Page:
    """Blocks of text with the role that each lies in, and how often every role occurs."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str | None, str]] = []
        self.roles: Counter[str] = Counter()
        self.open: list[tuple[str, str | None]] = [("", "")]  # tag and role; the role is None inside boilerplate tags
        self.parts: list[str] = []
        at = 0
        for token in TOKEN.finditer(html):
            if token.start() > at:
                self.parts.append(html[at : token.start()])
            at = token.end()
            if token[3]:
                self.tag(token[3].lower(), bool(token[2]), token[4])
        self.parts.append(html[at:])
        self.end_block()

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join(unescape("".join(self.parts)).split()):
                self.blocks.append((self.open[-1][1], text))
            self.parts = []

    def tag(self, name: str, closing: bool, attributes: str) -> None:
        if name == "br":
            self.parts.append(" ")
        if name not in BLOCKS:
            return
        self.end_block()
        if name not in STRUCTURE:
            return
        if closing:
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == name:
                    del self.open[depth:]
                    return
        elif not attributes.endswith("/"):
            names = " ".join(value.strip("\"'").lower() for value in NAMES.findall(attributes)) if attributes else ""
            outer = self.open[-1][1]
            own_heading = name == "header" and outer is not None and "/article" in outer
            role = None
            if outer is not None and (name not in BOILERPLATE_TAGS or own_heading):
                role = f"{outer}/{name}" + "".join(f".{word}" for word in sorted(names.split()) if word.isalpha())
                if name not in ("body", "main") and any(map(names_boilerplate, names.split())):
                    role += "!"  # boilerplate by name
                self.roles[role] += 1
            self.open.append((name, role))

    def text(self, article: str | None, cleared: str | None = None) -> str:
        """Blocks in the role ``article``; else in any article or main element; else all but boilerplate.

        Names of boilerplate on the path to the role ``cleared`` don't count.
        """
        named = lambda role: role[: role.rfind("!") + 1]
        kept = [(role, text) for role, text in self.blocks if role is not None and (not named(role) or f"{cleared}/".startswith(f"{named(role)}/"))]
        inside = [text for role, text in kept if article and f"{role}/".startswith(f"{article}/")]
        inside = inside or [text for role, text in kept if re.search(r"/(article|main)\b", role)]
        return "\n".join(inside or [text for _, text in kept])


def _pages(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))


def role_vectors(pages: DataFrame) -> DataFrame:
    """Per host and role: the ``vector`` of its occurrences, its ``n_pages``, the ``most`` in a page and its ``chars``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: dict[tuple[str, str], list[int]] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            page, key = Page(html), xxhash.xxh3_64_intdigest(html)
            chars: Counter[str] = Counter()  # text in boilerplate tags or no element counts for the empty role
            for role, text in page.blocks:
                chars[role or ""] += len(text)
            for role, n in (page.roles | Counter({"": 1})).items():
                entry = found.setdefault((host, role), [0, 0, 0, 0])
                entry[0] = (entry[0] + xxhash.xxh3_64_intdigest(key.to_bytes(8, "little"), n)) % (1 << 40)
                entry[1] += 1
                entry[2] = max(entry[2], n)
                entry[3] += chars[role]
        hosts, roles = zip(*found, strict=True) if found else ((), ())
        columns = list(zip(*found.values(), strict=True)) if found else [()] * 4
        arrays = [pa.array(hosts, pa.string()), pa.array(roles, pa.string()), *(pa.array(c, pa.int64()) for c in columns)]
        return pa.RecordBatch.from_arrays(arrays, ["host", "role", "vector", "n_pages", "most", "chars"])

    counted = map_batches(
        pages.select("host", "html"), by_batch(work, "html"), "host string, role string, vector long, n_pages long, most long, chars long"
    )
    return counted.groupBy("host", "role").agg(
        (F.sum("vector") % (1 << 40)).alias("vector"), F.sum("n_pages").alias("n_pages"), F.max("most").alias("most"), F.sum("chars").alias("chars")
    )


def article_roles(vectors: DataFrame) -> DataFrame:
    """``host``, ``article`` and ``cleared``.

    ``article`` is the smallest element of the host's template that encloses all
    its text, or the template's article or main element if that has text.
    ``cleared`` is the innermost element of the template that is named like
    boilerplate but carries most of the host's text; null where there is none.
    """
    total = vectors.groupBy("host").agg(F.sum("chars").alias("total"))
    vectors = vectors.where("role != ''")
    classes = vectors.groupBy("host", "vector").agg(F.max("n_pages").alias("support"), F.max("most").alias("most"))
    largest = classes.groupBy("host").agg(F.max("support").alias("pages"))
    valid = classes.where("most = 1").join(largest, "host").where("2 * support > pages").select("host", "vector")
    template = vectors.join(valid, ["host", "vector"]).select("host", F.col("role").alias("slot"))
    steps = F.split("role", "/")
    around = F.transform(F.sequence(F.lit(2), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    fillings = vectors.where("chars > 0").select("host", "role", "chars", F.explode(around).alias("slot")).join(template, ["host", "slot"])

    carried = fillings.where("endswith(slot, '!')").groupBy("host", "slot").agg(F.sum("chars").alias("chars"))
    cleared = carried.join(total, "host").where("2 * chars > total").groupBy("host").agg(F.max_by("slot", F.length("slot")).alias("cleared"))
    named = F.regexp_extract("role", "^(.*!)", 1)
    counts = (named == "") | F.coalesce(F.startswith(F.concat("cleared", F.lit("/")), F.concat(named, F.lit("/"))), F.lit(False))
    whole = vectors.join(cleared, "host", "left").where(counts).groupBy("host").agg(F.sum("chars").alias("whole"))
    slots = fillings.join(cleared, "host", "left").where(counts).groupBy("host", "slot").agg(F.sum("chars").alias("chars"))

    # an element that calls itself the article outranks a longer one that doesn't
    own = F.col("slot").rlike(r"/(article|main)[^/]*(/|$)")
    outer = F.when(own, F.regexp_extract("slot", r"^(.*?/(?:article|main)[^/]*)(/|$)", 1)).otherwise(F.col("slot"))
    slots = slots.join(whole, "host").where(own | (F.col("chars") == F.col("whole"))).select("host", outer.alias("article"), own.alias("own"), "chars")
    best = Window.partitionBy("host").orderBy(F.desc("own"), F.desc("chars"), F.desc(F.length("article")), "article")
    articles = slots.withColumn("place", F.row_number().over(best)).where("place = 1").select("host", "article")
    return articles.join(cleared, "host", "full")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; the text is empty where there is none.

    Character references are decoded, white space in a block becomes one space,
    and blocks are joined by line breaks in page order. A null html is an empty
    page; pages with a null or odd url share a template of their own. Repeated
    rows are each extracted.
    """
    pages = _pages(pages)
    articles = stored(article_roles(stored(role_vectors(pages), "html-roles")), "html-articles")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [Page(html).text(*roles) for html, *roles in zip(*(batch[name].to_pylist() for name in ("html", "article", "cleared")), strict=True)]
        return pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])

    located = pages.join(hinted(articles), "host", "left").select("page_id", "url", "html", "article", "cleared")
    return map_batches(located, by_batch(work, "html"), "page_id long, url string, text string")
