"""Main text of web pages by wrappers that are inferred for each host.

A few pages of a host are aligned, one after the other. Each page is a stream of
tags and texts; where two streams differ, the wrapper becomes more general: a
part that one page lacks is optional, a part that follows itself is a repeated
group, and different texts at one place are a text slot. The result is a regular
expression without alternatives, such as ``nav(ul(li(#)+)) article(h1(#) p(#)+)``.

The text slots of the wrapper's main part hold the article. All pages of the host
are then matched with the wrapper; parts that no sample page had count as optional
parts of where they stand. Texts that the wrapper knows as fixed are left out,
but for headings, which articles may share.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from operator import or_

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm.common import broadcast_value, text_slices
from murmur.session import stored
from murmur.sources.tables import read_table

SAMPLE_PAGES = 8
LONGEST_GROUP = 3
MAX_DEPTH = 100  # elements nested deeper than this are read as part of the one around them
WINDOW = 400
NEARLY_ALL = 0.95

# A tag that never closes ends at the next one.
ATTRIBUTES = r"""(?:"[^"]*+"|'[^']*+'|[^'"<>])*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|svg|iframe|object)\b{ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{ATTRIBUTES})>|<[!?/][^<>]*+>?|<[a-z][^<>]*+>?",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
# Tags inside a line of text; they don't end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
EMPTY = set("area base col embed hr img input link meta param source track wbr br".split())
# Elements beside the article, and whole class names, ids and roles of such elements.
NEVER_TEXT_TAGS = set("head nav footer button select menu".split())
BESIDE_TAGS = NEVER_TEXT_TAGS | set("aside form dialog".split())
COMMENT_NAMES = set(
    "comment comments reply replies respond comment-list commentlist comment-form comment-section comments-area comments-section disqus_thread".split()
)
BESIDE_NAMES = COMMENT_NAMES | set(
    "ad ads advert adverts advertisement ad-slot ad-container ad-banner ad-wrapper adsbygoogle banner sponsor sponsored promo nav navbar navigation "
    "main-nav site-nav site-navigation main-navigation post-navigation nav-links menu main-menu breadcrumb breadcrumbs sidebar side-bar widget-area "
    "footer site-footer page-footer contentinfo complementary cookie cookies cookie-banner cookie-notice cookie-consent consent notice notices alert "
    "popup modal newsletter newsletter-signup subscribe share sharing share-buttons social-share sharedaddy social social-links social-icons related "
    "related-posts related-articles recommended pagination pager widget login signup search search-form searchform toolbar copyright hidden "
    "icon-comment icon-share".split()
)
MAIN_TAGS = {"article", "main"}
MAIN_NAMES = {"article", "post", "entry", "story", "content", "main", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE = HEADINGS | {"p", "li", "blockquote", "pre", "td", "th", "dd", "dt"}


@dataclass(eq=False, slots=True)
class Element:
    """An element of a page. Its label is its tag with the words of its class, id
    and role; ``!`` marks elements beside the article. ``size`` counts characters
    outside of links."""

    tag: str
    label: str
    names: frozenset[str]
    size: int = 0


def blocks(page: str) -> list[tuple[tuple[Element, ...], str]]:
    """The text blocks of a page in order, each with the elements around it.
    Character references are decoded, white space is one space.

    What holds most of the page's text isn't beside the article, whatever its
    name; only readers' comments can be longer than the article.
    """
    found = list(_blocks(page))
    total = sum(size for path, _, size in found if not any(e.tag in NEVER_TEXT_TAGS for e in path))
    for path, _, size in found:
        for e in path:
            e.size += size
    for path, _, _ in found:
        for e in path:
            large = 2 * e.size > total and e.tag not in NEVER_TEXT_TAGS and (e.tag not in INLINE or e is not path[-1])
            if large and e.label[0] == "!" and (e.size == total or not e.names & COMMENT_NAMES):
                e.label = e.label[1:]
    return [(path, text) for path, text, _ in found]


def _blocks(page: str) -> Iterator[tuple[tuple[Element, ...], str, int]]:
    stack: list[Element] = []
    before: list[list[str]] = []  # by open element: the text before it, if its line goes on after it
    text: list[str] = []
    deeper: list[str] = []  # tags of open elements beyond MAX_DEPTH
    n_deeper: Counter[str] = Counter()
    at = n_inline = linked = 0
    in_link = False

    def block() -> Iterator[tuple[tuple[Element, ...], str, int]]:
        nonlocal linked
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            yield tuple(stack), words, max(0, len(words) - linked)
        linked = 0

    def close(depth: int) -> Iterator[tuple[tuple[Element, ...], str, int]]:
        while len(stack) > depth:
            yield from block()
            stack.pop()
            text.extend(before.pop())

    for token in TOKEN.finditer(page):
        text.append(html.unescape(page[at : token.start()]))
        linked += in_link and len(text[-1])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            in_link = not token["end"] and "href" in token["attributes"].lower()
        inline = tag in INLINE
        if not tag or inline and (tag in EMPTY or not n_inline and (token["end"] or _label(tag, token["attributes"])[0][0] != "!")):
            if tag == "br":
                text.append(" ")
            continue
        if not inline:
            yield from block()
        if token["end"] and n_deeper[tag]:
            while (last := deeper.pop()) != tag:
                n_deeper[last] -= 1
            n_deeper[tag] -= 1
        elif len(stack) == MAX_DEPTH and not token["end"]:
            if tag not in EMPTY:
                deeper.append(tag)
                n_deeper[tag] += 1
        elif token["end"]:
            names = [x.tag for x in stack]
            if tag in names:
                deeper.clear()
                n_deeper.clear()
                yield from close(len(names) - 1 - names[::-1].index(tag))
        elif tag not in EMPTY and tag not in ("html", "body"):
            top = len(stack) - 1
            while not inline and n_inline and top >= 0 and stack[top].tag in INLINE:
                top -= 1
            if not inline and top >= 0 and (stack[top].tag in HEADINGS | {"p"} or tag == stack[top].tag in ("li", "dt", "dd", "tr", "td", "th", "option")):
                yield from close(top)  # these end where the next one starts
            before.append(text[:] if inline else [])
            if inline:
                text.clear()
            stack.append(Element(tag, *_label(tag, token["attributes"])))
        n_inline = sum(x.tag in INLINE for x in stack)
    text.append(html.unescape(page[at:]))
    yield from close(0)
    yield from block()


def _tag(label: str) -> str:
    return label.lstrip("!").split(".")[0]


@lru_cache(maxsize=4096)
def _label(tag: str, attributes: str) -> tuple[str, frozenset[str]]:
    """An element's label and its whole names in lower case."""
    found = ["".join(x) for x in NAMED.findall(attributes)] if attributes else []
    names = frozenset(n.lower() for x in found for n in x.split())
    if tag in MAIN_TAGS:  # their classes often differ by page
        return tag, names
    label = ".".join([tag, *(w for x in found for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", x))])
    beside = tag in BESIDE_TAGS or names & BESIDE_NAMES or attributes and HIDDEN.search(attributes)
    return ("!" + label if beside else label), names


@dataclass
class Part:
    """One place of a wrapper: an element with its groups of parts, or a text.
    ``texts`` are the texts that stood there, each with its pages as a bit set."""

    label: str
    groups: list[Group] = field(default_factory=list)
    texts: dict[str, int] = field(default_factory=dict)


@dataclass
class Group:
    """Parts that stand together; they may repeat, and pages may lack them."""

    parts: list[Part]
    repeated: bool = False
    optional: bool = False

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(p.label for p in self.parts)


def page_tree(page: str, number: int = 0) -> Part:
    """A page as a wrapper that fits this page, the sample page of that number."""
    root = Part("")
    open_parts: list[Part] = [root]
    before: tuple[Element, ...] = ()
    for path, text in blocks(page):
        shared = 0
        while shared < min(len(path), len(before)) and path[shared] is before[shared]:
            shared += 1
        before = path
        del open_parts[shared + 1 :]
        for element in path[shared:]:
            open_parts[-1].groups.append(Group([part := Part(element.label)]))
            open_parts.append(part)
        open_parts[-1].groups.append(Group([Part("#", texts={text: 1 << number})]))
    return _folded(root)


def _folded(part: Part) -> Part:
    """Turn parts that follow themselves into repeated groups."""
    out: list[Group] = []
    for group in part.groups:
        out.append(Group([_folded(p) for p in group.parts], group.repeated, group.optional))
        for n in range(1, LONGEST_GROUP + 1):
            labels = tuple(x for g in out[-n:] for x in g.labels)
            before = next((k for k in (1, n) if len(out) >= n + k and tuple(x for g in out[-n - k : -n] for x in g.labels) == labels), 0)
            if before:
                parts = [p for g in out[-n - before : -n] for p in g.parts]
                again = [p for g in out[-n:] for p in g.parts]
                out[-n - before :] = [Group([_aligned(a, b) for a, b in zip(parts, again, strict=True)], repeated=True)]
                break
    part.groups = out
    return part


def _aligned(a: Part, b: Part) -> Part:
    """The wrapper that fits whatever either of two wrappers fits."""
    if a.label == "#":
        return Part("#", texts=a.texts | {t: pages | a.texts.get(t, 0) for t, pages in b.texts.items()})
    groups = []
    for i, j in _pairs([g.labels for g in a.groups], [g.labels for g in b.groups]):
        if i is None or j is None:
            alone = b.groups[j] if i is None else a.groups[i]
            groups.append(Group(alone.parts, alone.repeated, True))
        else:
            x, y = a.groups[i], b.groups[j]
            parts = [_aligned(p, q) for p, q in zip(x.parts, y.parts, strict=True)]
            groups.append(Group(parts, x.repeated or y.repeated, x.optional or y.optional))
    return _folded(Part(a.label, groups))


def _pairs(a: list[tuple[str, ...]], b: list[tuple[str, ...]]) -> Iterator[tuple[int | None, int | None]]:
    """Positions in two sequences, in order: two with equal labels, as many as
    can be, or one that has no partner. Long sequences are compared in windows,
    each going on from the middle of the one before."""
    i = j = 0
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            yield i, j
            i, j = i + 1, j + 1
            continue
        x, y = a[i : i + WINDOW], b[j : j + WINDOW]
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for m in range(len(x) - 1, -1, -1):
            row, below, label = best[m], best[m + 1], x[m]
            for n in range(len(y) - 1, -1, -1):
                row[n] = below[n + 1] + 1 if label == y[n] else max(below[n], row[n + 1])
        last = i + len(x) == len(a) and j + len(y) == len(b)
        m = n = 0
        while (m < len(x) and n < len(y)) and (last or m + n < WINDOW):
            if x[m] == y[n]:
                yield i + m, j + n
                m, n = m + 1, n + 1
            elif best[m + 1][n] >= best[m][n + 1]:
                yield i + m, None
                m += 1
            else:
                yield None, j + n
                n += 1
        i, j = i + m, j + n
    yield from ((k, None) for k in range(i, len(a)))
    yield from ((None, k) for k in range(j, len(b)))


def infer_wrapper(pages: list[str]) -> Part:
    """Align pages one by one to a wrapper that fits them all."""
    wrapper = page_tree(pages[0]) if pages else Part("")
    for number, page in enumerate(pages[1:], 1):
        wrapper = _aligned(wrapper, page_tree(page, number))
    return wrapper


def expression(part: Part) -> str:
    """A wrapper as a regular expression: ``#`` is a text slot, a quoted text is
    the same on all pages, ``+`` and ``?`` mark repeated and optional groups."""
    out = []
    for g in part.groups:
        inner = " ".join(
            (json.dumps(*p.texts, ensure_ascii=False) if len(p.texts) == 1 else "#") if p.label == "#" else f"{p.label}({expression(p)})" for p in g.parts
        )
        marks = "+" * g.repeated + "?" * g.optional
        out.append(f"({inner}){marks}" if marks and len(g.parts) > 1 else inner + marks)
    return " ".join(out)


def main_part(wrapper: Part, n_pages: int) -> dict:
    """What pages are matched with: the wrapper's elements as nested dicts.

    ``kind`` is ``in`` for the article, ``way`` for what is around it and ``out``
    for the rest; ``fixed`` are texts of the template, which stand on all (three at
    least) sample pages that have an article, headings excepted; ``again`` is where the next part of
    the page is looked for first, the start of the group if it repeats.

    The article is what stands in article or main elements; without any, it is
    the smallest element that holds nearly all text that differs by page.
    """
    articles: set[tuple[str, ...]] = set()
    slots: list[tuple[tuple[str, ...], dict[str, int]]] = []

    def walk(part: Part, path: tuple[str, ...], in_article: bool) -> None:
        for p in (p for g in part.groups for p in g.parts):
            if p.label == "#":
                slots.append((path, p.texts))
            elif not p.label.startswith("!"):
                inner = (*path, p.label)
                if p.label in MAIN_TAGS and not in_article:
                    articles.add(inner)
                walk(p, inner, in_article or p.label in MAIN_TAGS)

    walk(wrapper, (), False)
    if not articles:
        sizes = [(path, sum(len(t) * p.bit_count() for t, p in texts.items() if p.bit_count() < n_pages or n_pages == 1)) for path, texts in slots]
        if not any(size for _, size in sizes):
            sizes = [(path, sum(map(len, texts))) for path, texts in slots]
        articles = {_smallest_holder([(path, size) for path, size in sizes if size])}
    around = {path[:n] for path in articles for n in range(len(path))}
    own = [pages for path, texts in slots if any(path[:n] in articles for n in range(len(path) + 1)) for pages in texts.values()]
    with_article = reduce(or_, own, 0)
    has_template = with_article.bit_count() >= 3 and any(pages & with_article != with_article for pages in own)

    def place(part: Part, path: tuple[str, ...], in_article: bool) -> dict:
        in_article = in_article or path in articles
        kind = "in" if in_article else "way" if path in around else "out"
        fixed: list[str] = []
        parts: list[dict] = []
        for g in part.groups if kind != "out" else []:
            first = len(parts)
            for p in g.parts:
                if p.label == "#" and HEADINGS.isdisjoint(map(_tag, path)):
                    fixed += [t for t, pages in p.texts.items() if in_article and has_template and pages & with_article == with_article]
                elif p.label != "#" and not p.label.startswith("!"):
                    parts.append(place(p, (*path, p.label), in_article) | {"again": first if g.repeated else len(parts)})
        if in_article and not any(p["fixed"] or p["parts"] for p in parts):
            parts = []  # all of it is text of the article
        return {"label": part.label, "kind": kind, "fixed": fixed, "parts": parts}

    return place(wrapper, (), False)


def _smallest_holder(sizes: list[tuple[tuple[str, ...], int]]) -> tuple[str, ...]:
    """The innermost element with nearly all text and the titles, which are the
    headings of the highest level. Of several, one that is named as an article."""
    total = sum(size for _, size in sizes)
    title = min((_tag(x) for path, _ in sizes for x in path if _tag(x) in HEADINGS), default="")
    held: Counter[tuple[str, ...]] = Counter()
    titles: Counter[tuple[str, ...]] = Counter()
    for path, size in sizes:
        tags = [_tag(x) for x in path]
        for n in range(1 + next((i for i, tag in enumerate(tags) if tag in PROSE), len(tags))):
            held[path[:n]] += size
            titles[path[:n]] += title in tags
    holders = [p for p in held if held[p] >= NEARLY_ALL * total and titles[p] == titles[()]]
    named = [p for p in holders if p and MAIN_NAMES & {x.lower() for x in p[-1].split(".")[1:]}]
    return max(named or holders, key=len, default=())


class Match:
    """A page's element and the part of the wrapper that it was matched with."""

    __slots__ = ("at", "fixed", "kind", "parts")

    def __init__(self, kind: str, part: dict):
        self.kind, self.parts, self.fixed, self.at = kind, part.get("parts", ()), part.get("fixed", ()), 0

    def inner(self, label: str) -> Match:
        """Match the next element in this one: with the next part of its label, or else an earlier one."""
        for part in (*self.parts[self.at :], *self.parts[: self.at]) if self.parts else ():
            if part["label"] == label:
                self.at = part["again"]
                return Match(part["kind"], part)
        kind = self.kind if self.kind in ("in", "out") else "in" if label in MAIN_TAGS else "new"
        return Match(kind, {})


def _matched(found: list[tuple[tuple[Element, ...], str]], wrapper: dict) -> tuple[list[str], dict[str, int]]:
    """The article's texts, and how much text there is of each kind."""
    root = Match(wrapper["kind"], wrapper)
    matches: dict[Element, Match] = {}
    lines: list[str] = []
    sizes = {"in": 0, "way": 0, "out": 0, "new": 0}
    for path, text in found:
        if any(e.label[0] == "!" for e in path):
            continue
        match = root
        for e in path:
            if e not in matches:
                matches[e] = match.inner(e.label)
            match = matches[e]
        sizes[match.kind] += len(text)
        if match.kind == "in" and text not in match.fixed:
            lines.append(text)
    return lines, sizes


def main_text(page: str, wrapper: dict) -> str:
    """The blocks of a page that belong to the article, one to a line."""
    found = blocks(page)
    lines, sizes = _matched(found, wrapper)
    if found and (not sizes["in"] or sizes["new"] > sizes["in"]):  # this page isn't built like the sample
        lines, _ = _matched(found, main_part(page_tree(page), 1))
    return "\n".join(lines)


def extract_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """Add ``text``, the article of each page, to ``page_id`` and ``url``.

    Wrappers are inferred from up to ``sample_pages`` pages of each host, chosen
    by the hash of their ids. A null or empty page has an empty text. Pages
    without a host in their ``url`` share one wrapper.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    order = F.xxhash64("page_id")
    chosen = (
        pages.where("page_id is not null and html is not null")
        .groupBy("host", F.pmod(order, F.lit(sample_pages)).alias("nth"))
        .agg(F.min(F.struct(order.alias("hash"), "page_id")).alias("first"))
        .select("host", "first.page_id")
    )

    def infer(sample: pd.DataFrame) -> pd.DataFrame:
        texts = sample.sort_values("page_id").html.drop_duplicates().tolist()
        wrapper = infer_wrapper(texts)
        return pd.DataFrame({"host": [sample.host.iloc[0]], "wrapper": [json.dumps(main_part(wrapper, len(texts)))], "expression": [expression(wrapper)]})

    sample = pages.join(stored(chosen, "sample-pages"), ["host", "page_id"], "left_semi").select("host", "page_id", "html")
    wrappers = stored(sample.groupBy("host").applyInPandas(infer, "host string, wrapper string, expression string"), "wrappers")
    fallback = broadcast_value(pages.sparkSession, json.dumps(main_part(Part(""), 0) | {"kind": "way"}))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict] = {}
        for rows, texts in text_slices(batches, "html"):
            out = []
            for text, wrapper in zip(texts, rows.column("wrapper").to_pylist(), strict=True):
                wrapper = wrapper or fallback.value
                if wrapper not in known:
                    known[wrapper] = json.loads(wrapper)
                out.append(main_text(text.decode("utf-8", "replace"), known[wrapper]))
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(out, pa.string())], names=["page_id", "url", "text"])

    # Stored wrappers have a known size: Spark sends them to all tasks if they are small, and shuffles otherwise.
    joined = pages.join(wrappers.select("host", "wrapper"), "host", "left").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(extract, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
