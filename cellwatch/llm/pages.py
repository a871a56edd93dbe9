"""Main text of web pages through wrappers inferred for each host.

A page is read as a stream of text blocks, each named by the containers around
it.  The streams of a host are aligned one after another into a wrapper, a
regular expression without unions: what only some pages have becomes an
optional group, what recurs becomes a repeated group, and the texts are slots.
The wrapper tells which slots of the host's pages hold the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .common import load, shuffle_partitions

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that hold other blocks, elements that are one block, and elements whose content is not markup.
CONTAINERS = frozenset("""html head body main article section div nav header footer aside form ul ol dl table menu
    figure blockquote details dialog template noscript iframe select button textarea svg object video audio canvas title""".split())
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li tr td th dt dd pre address hr caption figcaption legend option summary".split())
RAW = frozenset(("script", "style"))
ARTICLES = frozenset(("article", "main", "articlebody"))
# Elements, and words in class, id or role, that mark what is not the article.
ASIDES = frozenset("""head title nav header footer aside form menu template noscript iframe select button textarea dialog svg
    object video audio canvas ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion navbar
    navigation breadcrumb breadcrumbs masthead sidebar comment comments cookie cookies consent notice newsletter subscribe
    share sharing social related popup modal login search toolbar pagination""".split())
# Words that say where or how a part is shown.  In a name such as cookie-banner-wrapper they leave the meaning to the rest.
LAYOUT = frozenset("""area bar block bottom box btn button buttons card col column container content group icon icons inner item
    items left link links list main module outer page panel post posts right row section site thread title top widget wrap
    wrapper""".split())


class Item(NamedTuple):
    """A part of a wrapper: slots in order, and whether they may be absent or recur."""

    slots: tuple[str, ...]
    optional: bool = False
    repeated: bool = False


def text_blocks(page: str | None) -> Iterator[tuple[str, str]]:
    """The text blocks of the whole page in order: the containers around each and its text.

    Containers are named by element and by class, id and role, the words of each
    of these joined by hyphens and digits left out.
    Unclosed elements do no harm: a block ends where the next begins, and an end
    tag closes what is open inside its element.  Character references are decoded
    and white space becomes single spaces; blocks without text are left out.
    """
    page = page or ""
    path, words, at = [], [], 0

    def block() -> Iterator[tuple[str, str]]:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            yield "/".join(name for _, name in path), text

    while match := TOKEN.search(page, at):
        words.append(page[at:match.start()])
        at = match.end()
        closing, tag, attributes = match.groups()
        tag = (tag or "").lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag == "br":
            words.append(" ")
        elif tag in BLOCKS:
            yield from block()
        elif tag in CONTAINERS:
            yield from block()
            if not closing:
                named = " ".join("".join(x) for x in NAMED.findall(attributes))
                names = ("-".join(re.findall(r"[^\W\d_]+", name)) for name in named.lower().split())
                path.append((tag, ".".join([tag, *filter(None, names)])))
            elif any(tag == name for name, _ in path):
                while path.pop()[0] != tag:
                    pass
    words.append(page[at:])
    yield from block()


def folded(slots: list[str]) -> list[Item]:
    """A stream of slots with each run of one slot as a repeated item."""
    items: list[Item] = []
    for slot in slots:
        if items and items[-1].slots == (slot,):
            items[-1] = Item((slot,), repeated=True)
        else:
            items.append(Item((slot,)))
    return items


def aligned(wrapper: list[Item], stream: list[Item]) -> list[Item]:
    """Generalise ``wrapper`` so that it also covers ``stream``.

    Where both agree the item stays.  A mismatch becomes an optional item, or a
    repetition if it says again what stands just before it.
    """
    found: list[Item] = []

    def add(item: Item, optional: bool) -> None:
        if optional and found and found[-1].slots == item.slots:
            found[-1] = found[-1]._replace(repeated=True)
        else:
            found.append(item._replace(optional=item.optional or optional))

    match = SequenceMatcher(None, [i.slots for i in wrapper], [i.slots for i in stream], autojunk=False)
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            for own, other in zip(wrapper[a:b], stream[c:d]):
                add(Item(own.slots, own.optional or other.optional, own.repeated or other.repeated), False)
        else:
            for item in [*wrapper[a:b], *stream[c:d]]:
                add(item, True)
    return found


def expression(wrapper: list[Item]) -> str:
    """The wrapper as a readable regular expression over slots."""
    return " ".join(f"({' '.join(i.slots)}){'*' if i.optional and i.repeated else '?' if i.optional else '+' if i.repeated else ''}"
                    for i in wrapper)


def article_slots(slots: list[str]) -> tuple[list[str], list[str]]:
    """Which of a wrapper's slots hold the article: those inside an article or main element, and all others.

    The others are for pages without such an element.  Neither has what lies in
    a menu, notice or the like; ``social-links`` is one, ``social-policy`` is
    not, as only layout words may stand beside the marking ones.  Inside an article, such parts count only from
    the article inwards, and its own header belongs to it.
    """
    def words(part: str) -> set[str]:
        return set(re.split("[.-]", part))

    def aside(part: str, article: bool) -> bool:
        marks = ASIDES - {"header"} if article else ASIDES
        return any(own & marks and own <= ASIDES | LAYOUT for own in (set(name.split("-")) for name in part.split(".")))

    within, others = [], []
    for slot in slots:
        parts = slot.split("/")
        first = next((k for k, part in enumerate(parts) if words(part) & ARTICLES), None)
        if not any(aside(part, first is not None) for part in parts[first or 0:]):
            (others if first is None else within).append(slot)
    return sorted(within), sorted(others)


def host_of(url: str = "url") -> Column:
    """The host of an address in lower case; empty for what has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/:?#]+)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper per host of ``pages`` (url, html): host, wrapper (as text), slots of the article
    and other_slots, which hold it on pages that have none of these.

    Equal streams of a host are counted as one before they are aligned, first in
    slices and then across them, so a host that holds most pages is spread out.
    """
    @F.pandas_udf("array<string>")
    def stream(texts: pd.Series) -> pd.Series:
        return texts.map(lambda page: [i.slots[0] + "+" * i.repeated for i in folded([s for s, _ in text_blocks(page)])])

    def merge(groups: pd.DataFrame) -> list[Item]:
        wrapper: list[Item] | None = None
        for row in sorted(map(list, groups["stream"])):
            items = [Item((slot.rstrip("+?"),), "?" in slot, "+" in slot) for slot in row]
            wrapper = items if wrapper is None else aligned(wrapper, items)
        return wrapper or []

    def partial(groups: pd.DataFrame) -> pd.DataFrame:
        named = [i.slots[0] + "+" * i.repeated + "?" * i.optional for i in merge(groups)]
        return pd.DataFrame({"host": groups["host"].iloc[:1], "stream": [named]})

    def whole(groups: pd.DataFrame) -> pd.DataFrame:
        wrapper = merge(groups)
        slots, others = article_slots(sorted({s for i in wrapper for s in i.slots}))
        return pd.DataFrame({"host": groups["host"].iloc[:1], "wrapper": [expression(wrapper)], "slots": [slots],
                             "other_slots": [others]})

    streams = pages.select(host_of().alias("host"), stream("html").alias("stream")).distinct()
    slices = F.pmod(F.xxhash64("stream"), F.lit(shuffle_partitions(pages.sparkSession)))
    return (streams.groupBy("host", slices.alias("slice")).applyInPandas(partial, "host string, stream array<string>")
            .groupBy("host").applyInPandas(whole, "host string, wrapper string, slots array<string>, other_slots array<string>"))


def main_text(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """The article of each of ``pages`` (page_id, url, html) by its host's wrapper.

    Returns page_id, url and text: the blocks in page order, one per line; empty
    if the page has none.  A null page is empty.
    """
    @F.pandas_udf("string")
    def text(pages: pd.Series, slots: pd.Series, others: pd.Series) -> pd.Series:
        found = []
        for page, *choices in zip(pages, slots, others):
            blocks = list(text_blocks(page))
            kept = ([t for slot, t in blocks if slot in own] for own in (set(c if c is not None else ()) for c in choices))
            found.append("\n".join(next(filter(None, kept), [])))
        return pd.Series(found, dtype="object")

    return (pages.select("page_id", "url", "html", host_of().alias("host"))
            .join(wrappers.select("host", "slots", "other_slots"), "host", "left")
            .select("page_id", "url", text("html", "slots", "other_slots").alias("text")))


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = load(spark, base_dir, "pages")
    return main_text(pages, stored(infer_wrappers(pages))).withColumn("n_chars", F.length("text").cast("bigint"))
