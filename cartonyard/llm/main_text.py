"""The main text of web pages.

Markup says where most pages keep their text: in an article or main element,
less the menus, forms, adverts and other parts inside it that tags or class
names mark.  The unmarked blocks outside it, or all unmarked blocks of a page
without such an element, are the page's stream.  The streams of all pages of a
host go through suffix arrays: strings of bytes that come up on two different
pages are its template.  An article is kept whole; of a page without one, what
is left are the runs of text that only this page has.  A refrain within a page
stays, and so does the text of a page that the host has in several copies.

Text is kept whole: character references are decoded, white space within a
block becomes one space, and blocks follow each other in page order with a
space between them.  Null and empty pages have an empty text, and a page with
an unreadable address counts to a host of its own kind.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartonyard.llm.repeats import as_text, without_repeats
from cartonyard.llm.shared import stored

TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:(?>=\s*(?:\"[^\"]*\"|'[^']*'))|[^>])*+)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
MAIN = {"article", "main"}
CHROME = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "header"}
CONTAINERS = MAIN | CHROME | {"div", "section", "ul", "ol", "table", "span", "p", "figure"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "kbd", "mark", "q", "s", "samp",
          "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr", "img", "input", "label"}
#: parts of class names, ids and roles that mark what isn't main text
MARKS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "consent", "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
         "promo", "share", "sidebar", "social", "sponsored", "subscribe"}
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: parts of names that tell the state of a page or element, as in ``has-sidebar`` and ``comments-open``
STATES = {"closed", "disabled", "enabled", "has", "hide", "is", "no", "not", "off", "on", "open", "show", "with", "without"}
NAME_PARTS = re.compile(r"[^a-z0-9]+")
WHITE = re.compile(r"\s+")


def marked(attributes: str) -> bool:
    """Whether class, id or role name a part such as a menu, an advert or the readers' comments."""
    if "=" not in attributes:
        return False
    for name in " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower().split():
        parts = NAME_PARTS.split(name)
        if not MARKS.isdisjoint(parts) and STATES.isdisjoint(parts):
            return True
    return False


def page_blocks(page: str) -> tuple[list[str], list[str], bool]:
    """The blocks in article or main elements, the unmarked blocks outside them, and whether there is such an element.

    If all articles lie in marked parts, or are marked themselves, these marks don't count.
    """
    inside, veiled, outside, words = [], [], [], []
    open_, main, chrome, any_main, around = [], 0, 0, False, 0

    def close_block() -> None:
        block = WHITE.sub(" ", "".join(words)).strip()
        if block and main and chrome == around:
            (veiled if around else inside).append(block)
        elif block and not chrome:
            outside.append(block)
        words.clear()

    for token in TOKENS.finditer(page):
        text = token["text"]
        if text is not None:
            words.append(html.unescape(text) if "&" in text else text)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        if tag not in CONTAINERS:
            continue
        if token["end"]:
            if any(tag == name for name, *_ in open_):
                name = None
                while name != tag:
                    name, was_main, was_chrome = open_.pop()
                    if (was_main, was_chrome) != (main, chrome):
                        close_block()
                    main, chrome = was_main, was_chrome
        elif not token["rest"].endswith("/"):
            hidden = tag in CHROME and not (tag == "header" and main) or marked(token["rest"])
            if tag == "p" and not hidden:
                continue
            if hidden:
                close_block()
            open_.append((tag, main, chrome))
            if tag in MAIN and not main:
                around = chrome + hidden  # marks that hold for the whole article
            main, chrome, any_main = main + (tag in MAIN), chrome + hidden, any_main or tag in MAIN
    close_block()
    return inside or veiled, outside, any_main


def parts():
    """The main text of a page that marks it, and the unmarked blocks outside, one a line."""

    @F.arrow_udf("struct<main: string, unmarked: string>")
    def parted(pages: pa.Array) -> pa.Array:
        main, unmarked = [], []
        for page in pages:
            inside, outside, found = page_blocks(page.as_py() or "")
            main.append(" ".join(inside) if found else None)
            unmarked.append("\n".join(outside))
        return pa.StructArray.from_arrays([pa.array(main, pa.string()), pa.array(unmarked, pa.string())], ["main", "unmarked"])

    return parted


def host(url: str | Column) -> Column:
    """The host that an address names, in lower case."""
    return F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_text(pages: DataFrame, url: str = "url", page: str = "html", template_bytes: int = 48) -> DataFrame:
    """``pages`` with the column ``main_text`` in place of the markup; a column of that name is replaced.

    Strings of ``template_bytes`` or more that two different pages of a host have are its template.
    """
    kept = pages.drop("main_text")
    carried = [F.col(f"`{name}`") for name in kept.columns if name != page]
    read = stored(kept.select(F.struct(*carried).alias("page"), host(url).alias("host"),
                              parts()(page).alias("part")), "page_parts")
    whole = read.where("part.main IS NOT NULL").select("page.*", F.col("part.main").alias("main_text"))
    streams = read.select("page", "host", F.col("part.unmarked").alias("stream"), F.col("part.main").isNull().alias("wanted"))
    unique = without_repeats(streams.withColumn("key", F.xxhash64("page")), "key", "stream", template_bytes, within="host", across=True)
    unique = unique.where("wanted")
    left = F.trim(F.regexp_replace(as_text("repeats.kept"), r"\s+", " "))
    return whole.unionByName(unique.select("page.*", left.alias("main_text")))
