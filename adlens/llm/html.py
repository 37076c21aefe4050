"""Main text of web pages, found with a wrapper inferred from each host's pages.

A wrapper is a union-free regular expression over the lines of a page, each with
the tags around it. It is inferred by aligning the host's pages in order, one
after another: what only some pages have becomes optional, neighbours that recur
in varying number become a repeated group, and text that differs becomes a slot,
while text that never differs is part of the template. Tasks infer wrappers of
their own pages, which then merge per host.

A page's main text is all its articles. Where a page marks none, it is the whole
page without the lines that the wrapper knows as template. Menus, headers, footers, side columns, notices, adverts, forms and
reader comments are recognised by element, role or class and left out.

A null or broken page gives whatever text it has, at worst ''. Pages without a
host share one wrapper. Repeated rows are kept.
"""

from __future__ import annotations

import bisect
import functools
import json
import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.texts import slices
from adlens.session import scratch_path

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^<>]*>", re.S | re.I)
NAMES = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small
span strike strong sub sup time tt u var wbr br""".split())
# Elements that end where the next of their kind begins.
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
SCOPES = set("html body div article main section table ul ol dl td th blockquote select".split())

BOILERPLATE_TAGS = set("""nav footer aside form button select option iframe object dialog menu head
input""".split())
# A class, id or role marks boilerplate when it has one of the first words and, beside
# these, only words for a part of a page: "comment-body" does, while "has-sidebar"
# is the class of a page and "related-work" the id of a section.
BOILERPLATE_WORDS = set("""ad ads advert adverts advertisement advertising adsbygoogle banner sponsored sponsor promo
nav navbar navigation menu menubar breadcrumb breadcrumbs footer sidebar complementary contentinfo
search searchform cookie cookies consent gdpr notice notices alert popup modal newsletter subscribe signup
login share sharing social related recommended comment comments commentlist disqus replies reply respond""".split())
PART_WORDS = set("""area articles bar body bottom box button buttons container content footer form group icons inner
item items left links list main media outer page post posts primary reader right section site slot stories
sub thread top unit user widget widgets wrap wrapper""".split())
# Outside articles, these name the head of the site.
SITE_HEADERS = set("header site-header main-header top-header masthead".split())
# Whatever these are named, they hold the article or belong to it.
NEVER_BOILERPLATE = set("html body main article h1 h2 h3 h4 h5 h6".split())
ARTICLES = {"article", "main"}
# Markup nested deeper than this is read as if it stood at this depth.
DEEPEST = 60
# A line is template when at least this many pages of the host with different
# main texts have it and none differs. Copies of a page count once.
TEMPLATE_PAGES = 3


class Element(NamedTuple):
    """A tag with its children, text among them; ``label`` adds ``!`` to boilerplate."""

    tag: str
    label: str
    children: list


# An empty block, which ends a line.
BREAK = Element("div", "div", [])


def _label(tag: str, attributes: str, inside_article: bool) -> str:
    if tag in NEVER_BOILERPLATE:
        return tag
    names = {name for found in NAMES.findall(attributes)
             for name in "".join(found).lower().replace("_", "-").split()}
    site_header = not inside_article and (tag == "header" or names & SITE_HEADERS)
    if tag in BOILERPLATE_TAGS or site_header or any(map(_names_boilerplate, names)):
        return f"{tag}!"
    return tag


@functools.lru_cache(4096)
def _names_boilerplate(name: str) -> bool:
    words = {word for word in name.split("-") if word and not word.isdigit()}
    return bool(words & BOILERPLATE_WORDS) and words <= BOILERPLATE_WORDS | PART_WORDS


def parse(html: str) -> Element:
    """Read a page into elements; tags that are missing or in the wrong order do no harm."""
    root = Element("", "", [])
    stack, at = [root], 0
    opened: Counter[str] = Counter()

    def close(tags: set[str], stop: set[str]) -> None:
        if not any(opened[tag] for tag in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                opened.subtract(e.tag for e in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in stop:
                return

    for token in TOKEN.finditer(html):
        if token.start() > at:
            stack[-1].children.append(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if token[2]:
            deep = len(stack) > DEEPEST
            close({tag}, set())
            if deep and tag not in INLINE:
                stack[-1].children.append(BREAK)
            continue
        if tag in CLOSES:
            close(CLOSES[tag], SCOPES - CLOSES[tag])
        inside_article = any(opened[article] for article in ARTICLES)
        element = Element(tag, _label(tag, token[4], inside_article), [])
        if (len(stack) < DEEPEST or tag in VOID or element.label.endswith("!")
                or tag in ARTICLES and not inside_article):
            stack[-1].children.append(element)
        else:  # what it holds goes to the element around it
            element = Element(tag, tag, stack[-1].children)
            if tag not in INLINE:
                element.children.append(BREAK)
        if tag not in VOID:
            stack.append(element)
            opened[tag] += 1
    stack[-1].children.append(html[at:])
    return root


def _line(text: str) -> str:
    return " ".join(unescape(text).split())


class Slot(NamedTuple):
    """A place for a line among a host's pages.

    ``path`` hashes the tags around it. ``line`` hashes these and the text, and
    is None once pages differ. ``seen`` has hashes of main texts it came with, as
    many as it takes to call the line template.
    """

    path: int
    line: int | None
    seen: list[int]


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"), seed)


def _lines(element: Element, leave_out: Collection[str] = ()) -> Iterator[tuple[int, str]]:
    """The lines of an element in page order, each with the hash of its path; some tags can be left out."""
    parts: list[str] = []

    def read(element: Element, path: int) -> Iterator[tuple[int, str]]:
        for child in element.children:
            if isinstance(child, str):
                parts.append(child)
            elif child.tag == "br":
                parts.append(" ")
            elif child.label.endswith("!"):
                continue
            elif child.tag in INLINE:
                yield from read(child, path)
            else:
                yield from end(path)
                if child.tag not in leave_out:
                    inner = _hash(child.tag, path)
                    yield from read(child, inner)
                    yield from end(inner)

    def end(path: int) -> Iterator[tuple[int, str]]:
        text = _line("".join(parts))
        parts.clear()
        if text:
            yield path, text

    yield from read(element, 0)
    yield from end(0)


def _articles(element: Element) -> Iterator[Element]:
    """The outermost articles in an element."""
    for child in element.children:
        if isinstance(child, Element) and not child.label.endswith("!"):
            yield from [child] if child.tag in ARTICLES else _articles(child)


def wrapper_of(page: Element) -> list[Slot]:
    """The wrapper of a single page: a slot for each line outside its articles."""
    seen = [_hash("\n".join(text for place in list(_articles(page)) or [page] for _, text in _lines(place)))]
    return [Slot(path, _hash(text, path), seen) for path, text in _lines(page, ARTICLES)]


def _same_lines(one: list[Slot], other: list[Slot]) -> list[tuple[int, int]]:
    """Places of equal lines, in order in both wrappers: a longest such sequence."""
    def numbered(slots: list[Slot]) -> dict[tuple[int, int], int]:
        often: Counter[int] = Counter()
        found = {}
        for i, slot in enumerate(slots):
            if slot.line is not None:
                found[slot.line, often[slot.line]] = i
                often[slot.line] += 1
        return found

    places = numbered(other)
    ends: list[int] = []  # the lowest place in ``other`` where a sequence of each length ends
    chains: list[tuple] = []
    for key, i in numbered(one).items():
        if (j := places.get(key)) is not None:
            size = bisect.bisect_left(ends, j)
            chain = (i, j, chains[size - 1] if size else None)
            ends[size:size + 1], chains[size:size + 1] = [j], [chain]
    found, chain = [], chains[-1] if chains else None
    while chain:
        found.append(chain[:2])
        chain = chain[2]
    return found[::-1]


def _join(one: Slot, other: Slot) -> Slot:
    if one.line is None or one.line != other.line:
        return Slot(one.path, None, [])
    return Slot(one.path, one.line, sorted({*one.seen, *other.seen})[:TEMPLATE_PAGES])


def _fit(one: list[Slot], other: list[Slot]) -> list[Slot]:
    """Join slots between two equal lines by their paths, in order.

    Slots without a partner are optional. Where a path has more slots in
    ``other``, those left over repeat its last one.
    """
    places: dict[int, list[int]] = {}
    # Slots whose text differs anyway come first, so that an optional line keeps its own.
    for i in sorted(range(len(one)), key=lambda i: one[i].line is not None):
        places.setdefault(one[i].path, []).append(i)
    joined, used, at = list(one), Counter(), 0
    added: dict[int, list[Slot]] = {}
    for slot in other:
        if known := places.get(slot.path):
            i = known[min(used[slot.path], len(known) - 1)]
            used[slot.path] += 1
            joined[i] = _join(joined[i], slot)
            at = i + 1
        else:
            added.setdefault(at, []).append(slot)
    return [slot for i in range(len(one) + 1) for slot in [*added.get(i, []), *joined[i:i + 1]]]


def merge(one: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper of all pages behind two wrappers."""
    merged: list[Slot] = []
    i = j = 0
    for a, b in [*_same_lines(one, other), (len(one), len(other))]:
        for slot in [*_fit(one[i:a], other[j:b]), *map(_join, one[a:a + 1], other[b:b + 1])]:
            # Neighbours at one path whose texts differ are a repeated group.
            if not (merged and slot.line is None and merged[-1] == slot):
                merged.append(slot)
        i, j = a + 1, b + 1
    return merged


def template_rule(wrapper: list[Slot]) -> str:
    """The template lines of the host, as JSON."""
    return json.dumps(sorted({slot.line for slot in wrapper
                              if slot.line is not None and len(slot.seen) == TEMPLATE_PAGES}))


@functools.lru_cache(4096)
def _read_rule(rule: str) -> frozenset[int]:
    return frozenset(json.loads(rule))


def main_text(html: str | None, rule: str | None) -> str:
    """The articles of a page, their lines in page order with an empty line between them.

    A page that marks no article gives all its text but the template lines of its host.
    """
    page = parse(html or "")
    if articles := list(_articles(page)):
        return "\n\n".join(text for article in articles for _, text in _lines(article))
    template = _read_rule(rule or "[]")
    return "\n\n".join(text for path, text in _lines(page) if not template or _hash(text, path) not in template)


def host_of(url: Column) -> Column:
    """The host name of a URL, or '' without one."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.coalesce(host, F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per ``host`` with the ``rule`` that its wrapper gives for its pages."""
    most_slots = 200_000  # that a task holds before it passes its wrappers on

    def align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list[Slot]] = {}

        def found() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays(
                [pa.array(list(wrappers), pa.string()), pa.array(map(json.dumps, wrappers.values()), pa.string())],
                names=["host", "wrapper"])
            wrappers.clear()
            return rows

        for batch in batches:
            for part in slices(batch, "html"):
                for host, html in zip(*(part.column(c).to_pylist() for c in ("host", "html")), strict=True):
                    wrapper = wrapper_of(parse(html or ""))
                    wrappers[host] = merge(wrappers[host], wrapper) if host in wrappers else wrapper
                if sum(map(len, wrappers.values())) > most_slots:
                    yield found()
        yield found()

    def merged(table: pa.Table) -> list[Slot]:
        # Sorted, as the order in which tasks deliver would change the result.
        found = sorted(table.column("wrapper").to_pylist())
        return functools.reduce(merge, ([Slot(*slot) for slot in json.loads(wrapper)] for wrapper in found))

    def merge_part(table: pa.Table) -> pa.Table:
        return pa.table([table.column("host")[:1], pa.array([json.dumps(merged(table))])], names=["host", "wrapper"])

    def merge_host(table: pa.Table) -> pa.Table:
        return pa.table([table.column("host")[:1], pa.array([template_rule(merged(table))])], names=["host", "rule"])

    # A host with very many pages merges in two steps.
    return (pages.select(host_of(F.col("url")).alias("host"), "html")
            .mapInArrow(align_pages, "host string, wrapper string")
            .withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
            .groupBy("host", "part").applyInArrow(merge_part, "host string, wrapper string")
            .groupBy("host").applyInArrow(merge_host, "host string, rule string"))


def extract(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``text``, the main text of ``html``, and its length ``n_chars`` to the ``keep`` columns."""
    spark = pages.sparkSession
    keep = [c for c in keep if c not in ("text", "n_chars")]
    infer_wrappers(pages).write.parquet(path := scratch_path(spark, "wrappers"))
    rules = spark.read.parquet(path)
    packed = pages.select(host_of(F.col("url")).alias("host"), F.col("html").alias("page"),
                          F.struct(*keep).alias("kept")).join(rules, "host", "left")
    schema = packed.select("kept", F.lit("").alias("text")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "page"):
                texts = map(main_text, part.column("page").to_pylist(), part.column("rule").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("kept"), pa.array(texts, pa.string())],
                                                 names=["kept", "text"])

    return (packed.select("page", "rule", "kept").mapInArrow(run, schema)
            .select("kept.*", "text", F.length("text").cast("long").alias("n_chars")))
