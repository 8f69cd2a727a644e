"""Main text of web pages, by the template that the pages of a site share.

Every page is a sequence of tokens: its elements, told apart by the path of
elements around them, and its pieces of text.
Tokens that occur equally often in every page of a host form an equivalence
class; classes that most of the host's pages have, nested by their paths, are
the template.  What the template leaves open are slots.  Menus, adverts,
forms and the like are slots by their names; of the others, the slot that
holds the article is kept.  A page's own article comes before a slot that is
not marked as one, and no name discards what holds the only article.
"""

from __future__ import annotations

import html
import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.closures import ship_by_value
from sluice.llm.frames import free_name, materialize
from sluice.llm.urls import host_of

NAME = re.compile(r"(/?)([a-z][^\s/>]*)", re.I)
QUOTE = re.compile(r"""=\s*(["'])""")
#: Elements whose content is no text of the page.
RAW = set("script style noscript template textarea title iframe svg".split())
LABEL = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " frameset h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre search section select summary"
    " table tbody td tfoot th thead tr ul".split()
)
VOID = {"hr"}
#: Elements that end where the next of the same kind begins.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements and words in class, id or role that name what is not the article.
ASIDE = set("aside button dialog footer form head menu nav search select".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments cookie cookies footer form menu nav"
    " navbar navigation newsletter notice notices popup promo related respond reviews share sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that say nothing about what an element holds.
NEUTRAL_WORDS = set("area bar block box button buttons container content div group inner item items link links list outer section site top wrap wrapper".split())
#: Elements that are never the article's frame; a form can be.
NEVER_AROUND = (ASIDE | {"header"}) - {"form"}
ARTICLE_WORDS = {"article", "articlebody"}

PLAIN, OUTSIDE, MAIN, ARTICLE, TEXT = range(5)
#: Share of a host's pages that a class must occur in, and least number of pages before repeated text counts as template.
SUPPORT, REPEATED = 0.5, 4
#: A slot goes on to the inner element that holds this share of its text.
CORE = 0.7


@dataclass
class Element:
    name: str
    path: int
    role: int
    outside: bool
    #: role of the slot and of the marked element around, or 0
    inside: int
    marked: int
    start: int


@dataclass
class Page:
    """What one pass over a page finds."""

    #: path -> [parent, role, occurrences, text, linked text]
    tokens: dict[int, list[int]] = field(default_factory=dict)
    #: (role of the template slot, role as marked, text) of every block
    blocks: list[tuple[int, int, str]] = field(default_factory=list)
    #: characters of all blocks, the template's included
    size: int = 0


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest(repr(parts).encode("utf-8", "replace")) >> 1


class Tags:
    """The tags of a page from left to right: (start, end, name, is an end tag, attributes).

    Comments and raw elements are tags without a name.  Each character is passed
    a fixed number of times, however damaged the page is: what has been looked
    for in vain is not looked for again.  A tag that is never closed is text."""

    def __init__(self, source: str):
        self.source = source
        self.missing: set[str] = set()

    def find(self, wanted: str, start: int) -> int:
        """Where ``wanted`` begins, or -1."""
        at = -1 if wanted in self.missing else self.source.find(wanted, start)
        if at < 0:
            self.missing.add(wanted)
        return at

    def end_of_tag(self, start: int) -> int:
        """The ``>`` that closes a tag, outside quoted values."""
        end = self.find(">", start)
        while end >= 0 and (quote := QUOTE.search(self.source, start, end)):
            closed = self.find(quote[1], quote.end())
            if closed < 0:
                break
            start = closed + 1
            if closed > end:
                end = self.find(">", start)
        return end

    def end_of_raw(self, name: str, start: int) -> int:
        """Where the element ``name`` ends, or -1."""
        if name in self.missing:
            return -1
        found = re.compile(rf"</{name}\s*>", re.I).search(self.source, start)
        if not found:
            self.missing.add(name)
        return found.end() if found else -1

    def __iter__(self) -> Iterator[tuple[int, int, str, bool, str]]:
        at = self.find("<", 0)
        while at >= 0:
            end, name, closing, attributes = at + 1, None, False, ""
            if self.source.startswith("<!--", at):
                close = self.find("-->", at + 4)
                end, name = close + 3 if close >= 0 else len(self.source), ""
            elif (tag := NAME.match(self.source, at + 1)) or self.source.startswith(("<!", "<?"), at):
                close = self.end_of_tag(tag.end() if tag else at)
                if close >= 0:
                    end, name = close + 1, tag[2].lower() if tag else ""
                    closing, attributes = bool(tag and tag[1]), self.source[tag.end() : close] if tag else ""
                    if name in RAW and not closing and not (name == "svg" and attributes.endswith("/")):
                        end, name = max(end, self.end_of_raw(name, end)), ""
            if name is not None:
                yield at, end, name, closing, attributes
            at = self.find("<", end)


def _is_aside(value: str) -> bool:
    """Whether a class, id or role names what is not the article, such as "ad-box", but not "share-price"."""
    for name in value.lower().split():
        words = set(re.findall("[a-z]+", name)) - NEUTRAL_WORDS
        if words and words <= ASIDE_WORDS:
            return True
    return False


def _role(name: str, attributes: str, within: list[Element], by_words: bool) -> tuple[str, int]:
    """Label and role of an element from its name, class, id and role."""
    values = [value.strip("\"'") for value in LABEL.findall(attributes)] if attributes else []
    words = [w for value in values for w in re.split(r"[^a-z]+", value.lower()) if w]
    if name in ("html", "body", "main"):
        role = MAIN if name == "main" or "main" in words else PLAIN
        role = role if ARTICLE_WORDS.isdisjoint(words) else ARTICLE
    elif name in ASIDE or by_words and any(map(_is_aside, values)) or (name == "header" or "header" in words) and not within[-1].marked:
        role = OUTSIDE
    elif name == "article" or not ARTICLE_WORDS.isdisjoint(words):
        role = ARTICLE
    else:
        role = MAIN if "main" in words else PLAIN
    return " ".join([name, *words]), role


def read_page(
    source: str,
    slots: frozenset[int] = frozenset(),
    template_texts: frozenset[int] = frozenset(),
    frames: frozenset[int] = frozenset(),
    by_words: bool = True,
) -> Page:
    """Tokens and blocks of a page; ``slots`` and ``template_texts`` come from its host's template.

    Elements that begin at ``frames`` are kept whatever their names.  Where
    the only article was discarded, the page is read again with the elements
    around it as frames, and where all text was discarded, again without
    regard to words in class, id and role."""
    page = Page()
    stack = [Element("", 0, PLAIN, False, int(0 in slots), 0, -1)]
    around: set[int] = set()
    piece: list[str] = []
    linked, discarded, at = False, False, 0
    opened: Counter[str] = Counter()

    def finish_block() -> None:
        text = " ".join("".join(piece).split())
        piece.clear()
        top = stack[-1]
        if not text or top.outside:
            return
        page.size += len(text)
        token = _hash(top.path, text)
        if token not in template_texts:
            page.blocks.append((top.inside, top.marked, text))
        page.tokens.setdefault(token, [top.path, TEXT, 0, 0, 0])[2] += 1
        if top.path:
            page.tokens[top.path][4 if linked else 3] += len(text)

    def close(name: str) -> None:
        while opened[name]:
            last = stack.pop().name
            opened[last] -= 1
            if last == name:
                return

    for start, end, name, closing, attributes in Tags(source):
        if start > at and not stack[-1].outside:
            piece.append(html.unescape(source[at:start]))
        at = end
        if name == "br":
            piece.append(" ")
        elif name == "a":
            linked = not closing
        if name not in BLOCKS:
            continue
        finish_block()
        if closing:
            close(name)
            continue
        if stack[-1].name == "p" or stack[-1].name == name and name in SELF_CLOSING:
            opened[stack.pop().name] -= 1
        if name in VOID:
            continue
        label, role = _role(name, attributes, stack, by_words)
        top = stack[-1]
        if role == OUTSIDE and start in frames:
            role = ARTICLE if name == "article" else PLAIN
        elif name in ("article", "main") and (top.outside or role == OUTSIDE) and not opened["article"] and not opened["main"]:
            outside = [e for e in stack if e.role == OUTSIDE]
            if all(e.name not in NEVER_AROUND for e in outside):
                around.update([e.start for e in outside], [start] if role == OUTSIDE else [])
        discarded |= role == OUTSIDE
        path = _hash(top.path, label)
        if not top.outside:
            page.tokens.setdefault(path, [top.path, role, 0, 0, 0])[2] += 1
        mark = role if role in (MAIN, ARTICLE) else 0
        inside = max(top.inside, mark or 1) if path in slots else top.inside
        stack.append(Element(name, path, role, top.outside or role == OUTSIDE, inside, max(top.marked, mark), start))
        opened[name] += 1
    if at < len(source) and not stack[-1].outside:
        piece.append(html.unescape(source[at:]))
    finish_block()
    if around and not frames and all(t[1] != ARTICLE for t in page.tokens.values()):
        again = read_page(source, slots, template_texts, frozenset(around), by_words)
        if again.size > 2 * page.size:
            return again
    if discarded and by_words and not page.size:
        return read_page(source, slots, template_texts, frames, False)
    # Inner elements come after those around them, so this adds up their texts.
    for parent, _, _, text, links in reversed(page.tokens.values()):
        if parent in page.tokens:
            page.tokens[parent][3] += text
            page.tokens[parent][4] += links
    return page


def page_text(source: str | None, slots: np.ndarray | None, template_texts: np.ndarray | None) -> str:
    """Blocks of the article, one per line.

    A page that lacks its host's article has what it marks as article itself,
    then what is in an unmarked slot, or else all that is not named as
    something else."""
    if not source:
        return ""
    known = lambda x: frozenset() if x is None else frozenset(map(int, x))
    # An article of repeated texts alone is no template.
    blocks = chosen(source, known(slots), known(template_texts)) or chosen(source, known(slots), frozenset())
    return "\n".join(blocks)


def chosen(source: str, slots: frozenset[int], template_texts: frozenset[int]) -> list[str]:
    """The blocks that :func:`page_text` joins."""
    blocks = read_page(source, slots, template_texts).blocks
    for role in (ARTICLE, MAIN):
        for kept in ([t for inside, _, t in blocks if inside == role], [t for _, marked, t in blocks if marked == role]):
            if kept:
                return kept
    if kept := [t for inside, _, t in blocks if inside]:
        return kept
    return [t for _, _, t in blocks]


def _page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, source in zip(batch["host"], batch["html"]):
            same = xxhash.xxh64_intdigest(source.encode("utf-8", "replace")) >> 1
            rows += [(host, same, token, *values) for token, values in read_page(source).tokens.items()]
        yield pd.DataFrame(rows, columns=["host", "page", "token", "parent", "role", "n", "text", "links"])


def nest_classes(tokens: pd.DataFrame) -> set[int]:
    """Elements of the template: those of classes that lie within it, from the page's outermost on.

    Tokens with equal vectors are one class.  A class is valid if each of its
    elements lies in the template so far or in the class itself."""
    template, left = {0}, [dict(zip(c["token"], c["parent"])) for _, c in tokens.groupby("vector")]
    while valid := [c for c in left if all(parent in template or parent in c for parent in c.values())]:
        template.update(*valid)
        left = [c for c in left if c not in valid]
    return template


def deduce_template(tokens: pd.DataFrame) -> pd.DataFrame:
    """Slots and repeated texts of one host, from its tokens with their vectors.

    Text belongs to the template if its class also holds an element of the
    template, that is, if it comes and goes with the page's frame.  Of the
    elements, the one marked as article is the slot; without marks, it is the
    innermost one that holds most of the text."""
    elements = tokens[tokens["role"] != TEXT]
    elements = elements[elements["token"].isin(nest_classes(elements))]
    frame = set(elements["vector"])
    texts = tokens[(tokens["role"] == TEXT) & tokens["vector"].isin(frame)]
    slots: list[int] = []
    for role in (ARTICLE, MAIN):
        slots = slots or elements.loc[elements["role"] == role, "token"].tolist()
    if not slots:
        inner: dict[int, list[tuple[int, int, bool]]] = {}
        for r in elements[elements["role"] == PLAIN].itertuples():
            inner.setdefault(r.parent, []).append((r.text, r.token, r.total > r.pages))
        at, held = 0, sum(t for t, *_ in inner.get(0, []))
        # An element that is repeated within a page is a paragraph of the slot, not a slot.
        while inner.get(at) and max(inner[at])[0] >= CORE * held > 0 and not max(inner[at])[2]:
            held, at, _ = max(inner[at])
        slots = [at]
    return pd.DataFrame({"host": [tokens["host"].iloc[0]], "slots": [slots], "texts": [texts["token"].tolist()]})


def site_templates(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """(host, slots, texts) for every host of ``pages``."""
    read = pages.select(host_of(F.col(url)).alias("host"), F.col(source).alias("html")).filter("html != ''")
    tokens = read.mapInPandas(
        _page_tokens, "host string, page long, token long, parent long, role int, n long, text long, links long"
    )
    # A token's vector of occurrences, as a sum that grows with every page and count.
    vector = F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).cast("string")
    tokens = tokens.groupBy("host", "token").agg(
        F.first("parent").alias("parent"),
        F.first("role").alias("role"),
        F.count(F.lit(1)).alias("pages"),
        F.sum("n").alias("total"),
        F.sum("text").alias("text"),
        (F.min("page") != F.max("page")).alias("varied"),
        vector.alias("vector"),
    )
    tokens = materialize(tokens, "page-tokens")
    hosts = read.groupBy("host").agg(F.count(F.lit(1)).alias("all"))
    # Few tokens are in most pages of a host, however many pages it has.
    template = (F.col("role") != TEXT) | (F.col("pages") >= REPEATED) & F.col("varied")
    common = tokens.filter(template).join(hosts, "host").filter(F.col("pages") >= F.col("all") * SUPPORT).drop("all")
    return common.groupBy("host").applyInPandas(deduce_template, "host string, slots array<long>, texts array<long>")


def extract_text(pages: DataFrame, into: str = "text", url: str = "url", source: str = "html") -> DataFrame:
    """``pages`` with their main text in column ``into``.

    White space within a block is one space, blocks are joined by a line
    feed.  Null and empty pages have an empty text.  Pages without a host
    share one template; a host with a single page has that page as its
    template.  Repeated rows get the same text."""
    templates = materialize(site_templates(pages, url, source), "site-templates")

    @F.pandas_udf("string")
    def text_of(sources: pd.Series, slots: pd.Series, texts: pd.Series) -> pd.Series:
        return pd.Series([page_text(*row) for row in zip(sources, slots, texts)], dtype=object)

    t = free_name(pages, "template")
    templates = templates.select(F.struct("*").alias(t))
    joined = pages.join(templates, host_of(F.col(url)) == F.col(t).host, "left")
    columns: list[str | Column] = [c for c in pages.columns if c.lower() != into.lower()]
    return joined.select(*columns, text_of(F.col(source), F.col(t).slots, F.col(t).texts).alias(into))


ship_by_value(sys.modules[__name__])
