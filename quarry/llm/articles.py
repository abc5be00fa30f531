"""Extraction of the main text of web pages by deducing the template of each site.

A page is a sequence of tokens: its elements, told apart by their place in the markup, and its
blocks of text.  Tokens that occur equally often on every page of a host share an occurrence
vector and form an equivalence class; large and frequent classes come from the site's template.
A class token is valid if it always stands in the same gap between the tokens found once on every
page, so that valid classes nest.  The template tells which element holds the articles and which
blocks of text are the site's own; what remains in that element are the slots with the article.

Occurrence vectors are compared by a hash that can be added up page by page, so a host with a
third of all pages is spread over all tasks.  Pages are read where they lie: only hashes of tokens move.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quarry.session import work_dir

# Hosts with fewer pages say too little about their template; they share one.
MIN_PAGES = 5
# A class needs this many tokens, found on at least half of the pages.
MIN_CLASS = 3
# Share of a site's text that an element without a telling name must hold to be the article's.
MAIN_SHARE = 0.7

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol option p pre
section select summary svg table tbody td template tfoot th thead tr ul""".split())
VOID = frozenset("hr".split())
# Elements that a new element of the given name closes; all blocks close a paragraph.
CLOSES = {"li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"},
          "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"}, "option": {"option"}, "body": {"p", "head"}}
# Elements, and words in classes, ids and roles, that mark what is not the article.
FURNITURE = frozenset("aside button dialog footer form head menu nav noscript select svg template".split())
FURNITURE_WORDS = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# With these words, a name describes the layout around the article.
LAYOUT_WORDS = frozenset("has layout no page with without wrap wrapper".split())
OTHER, CONTAINER, ARTICLE, TEXT, PAGE = range(5)

_ATTRIBUTES = r"""(?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*+(?:>|\Z)"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(script|style|textarea|title|iframe|noframes|xmp)(?=[\s/>])" + _ATTRIBUTES + r".*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    r"|<(/?)([a-z][^\s/>]*)(" + _ATTRIBUTES + ")", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_HUGE_REFERENCE = re.compile(r"&#\d{4000,};?")  # more digits than Python turns into a number


@dataclass(slots=True)
class Element:
    """An open element: ``role`` stands for its place in the markup, ``before`` counts the text ahead of it."""

    tag: str
    role: int
    dropped: bool
    article: bool
    before: int


@dataclass(slots=True)
class Page:
    """The tokens of a page outside menus, adverts and the like, in page order."""

    order: list[int] = field(default_factory=list)
    kinds: dict[int, int] = field(default_factory=dict)
    chars: Counter = field(default_factory=Counter)       # text inside the elements of a role
    parents: dict[int, int] = field(default_factory=dict)  # the element around each token
    blocks: list[tuple[int, str, bool]] = field(default_factory=list)  # token, text, whether it is all links


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def read_page(markup: str) -> Page:
    """The tokens of a page.  Unclosed and stray tags, and markup that ends early, are read as browsers do."""
    page = Page()
    stack = [Element("", 0, False, False, 0)]
    open_tags: Counter = Counter()
    parts: list[str] = []
    total = linked = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal total, linked
        text = " ".join("".join(parts).split())
        parts.clear()
        top = stack[-1]
        if text and not top.dropped:
            role = _signed(xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), top.role & 0xFFFFFFFF))
            page.order.append(role)
            page.kinds[role] = TEXT
            page.parents[role] = top.role
            page.blocks.append((role, text, linked >= len(text)))
            total += len(text)
        linked = 0

    def close() -> None:
        element = stack.pop()
        open_tags[element.tag] -= 1
        page.chars[element.role] += total - element.before

    def add_text(raw: str) -> None:
        nonlocal linked
        if raw and not stack[-1].dropped:
            text = html.unescape(_HUGE_REFERENCE.sub("�", raw)) if "&" in raw else raw
            parts.append(text)
            linked += len(text) if in_link else 0

    for found in _MARKUP.finditer(markup):
        add_text(markup[at:found.start()])
        at = found.end()
        closing, tag, attributes = found.group(2, 3, 4)
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append("\n")
        if tag not in BLOCKS:
            continue
        end_block()
        if closing:
            while open_tags[tag] > 0:
                last = stack[-1].tag
                close()
                if last == tag:
                    break
            continue
        while stack[-1].tag in CLOSES.get(tag, {"p"}):
            close()
        if tag in VOID:
            continue
        parent = stack[-1]
        names = " ".join("".join(n) for n in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        words = set(re.findall("[a-z]+", names))
        article = tag in ("article", "main") or "articlebody" in words
        named = words & ({"comment", "comments"} if article else FURNITURE_WORDS) and not words & LAYOUT_WORDS
        dropped = (parent.dropped or tag in FURNITURE or tag == "header" and not parent.article
                   or bool(named) and tag not in ("html", "body", "main"))
        letters = re.sub("[0-9]+", "", names)
        role = _signed(xxhash.xxh3_64_intdigest(f"{parent.role} {tag} {letters}".encode("utf-8", "surrogatepass")))
        stack.append(Element(tag, role, dropped, parent.article or article, total))
        open_tags[tag] += 1
        if not dropped:
            page.order.append(role)
            page.parents[role] = parent.role
            page.kinds[role] = (ARTICLE if article and not parent.article
                                else CONTAINER if tag in ("div", "section", "td", "body") else OTHER)
    add_text(markup[at:])
    end_block()
    while len(stack) > 1:
        close()
    return page


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page and token, with its part of the token's occurrence vector; token 0 is the page itself."""
    for batch in batches:
        rows = []
        for host, key, markup in zip(*(c.to_pylist() for c in batch.columns)):
            page = read_page(markup)
            rows.append((host, 0, PAGE, 0, key, 1))
            rows += [(host, role, page.kinds[role], page.chars[role], key, n) for role, n in Counter(page.order).items()]
        if rows:
            hosts, roles, kinds, chars, keys, n = zip(*rows)
            vector = _mixed(np.array(keys, np.int64).view(np.uint64) + np.array(n, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(roles, pa.int64()), pa.array(kinds, pa.int32()),
                                   pa.array(chars, pa.int64()), pa.array(vector.view(np.int64))],
                                  names=["site", "token", "kind", "chars", "vector"])


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def _classes(pages: DataFrame) -> DataFrame:
    """(site, tokens, once, chars, kinds): the tokens of each site's large and frequent equivalence classes.

    ``once`` marks those found once on every page.  Hosts with few pages form the site "" together.
    """
    same = [F.count(F.lit(1)).alias("pages"), F.bit_xor("vector").alias("vector"), F.sum("chars").alias("chars"),
            F.max("kind").alias("kind")]
    tokens = (pages.mapInArrow(_occurrences, "site string, token bigint, kind int, chars bigint, vector bigint")
              .groupBy("site", "token").agg(*same).where(f"pages > 1 OR kind <> {TEXT}"))
    folder = work_dir(pages.sparkSession, "page-tokens")
    tokens.write.parquet(folder)
    tokens = pages.sparkSession.read.parquet(folder)

    def sites(frame: DataFrame) -> DataFrame:
        return frame.where(f"kind = {PAGE}").select("site", F.col("pages").alias("total"), F.col("vector").alias("every"))

    small = tokens.join(sites(tokens), "site").withColumn("site", F.when(F.col("total") >= MIN_PAGES, F.col("site")).otherwise(""))
    merged = (small.groupBy("site", "token").agg(
        F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.sum("chars").alias("chars"),
        F.max("kind").alias("kind")))
    frequent = merged.join(sites(merged), "site").where(f"2 * pages >= total AND kind <> {PAGE}")
    # At most twice as many tokens as an average page has are found on half of the pages.
    return (frequent.groupBy("site", "vector", "every")
            .agg(F.collect_list(F.struct("token", "chars", "kind")).alias("found")).where(F.size("found") >= MIN_CLASS)
            .groupBy("site").agg(F.flatten(F.collect_list(F.transform("found", lambda t: F.struct(
                t["token"].alias("token"), t["chars"].alias("chars"), t["kind"].alias("kind"),
                (F.col("vector") == F.col("every")).alias("once"))))).alias("found")))


def _with_site(pages: DataFrame, sites: DataFrame) -> tuple[DataFrame, Row | None]:
    """``pages`` with the columns of their site, null for small hosts, and the row of the site that those share.

    ``sites`` is a stored table, so Spark knows its size and sends it to the pages if it is small.
    """
    return pages.join(sites.where("site <> ''"), "site", "left"), sites.where("site = ''").first()


def _gaps(pages: DataFrame, classes: DataFrame) -> DataFrame:
    """(site, token, low, high): the least and greatest gap in which a class token stands, over all pages."""
    known, shared = _with_site(pages, classes.select(
        "site", F.col("found.token").alias("tokens"), F.transform(F.filter("found", lambda t: t["once"]), lambda t: t["token"]).alias("once")))
    common = (set(shared["tokens"]), set(shared["once"])) if shared else (set(), set())

    def run(batches):
        for batch in batches:
            gaps: dict[tuple[str, int], tuple[int, int]] = {}
            for site, markup, tokens, once in zip(*(c.to_pylist() for c in batch.columns)):
                site = "" if tokens is None else site
                tokens, once = common if tokens is None else (set(tokens), set(once))
                gap = 0
                for token in read_page(markup).order:
                    if token in tokens:
                        low, high = gaps.get((site, token), (gap, gap))
                        gaps[site, token] = min(low, gap), max(high, gap)
                    if token in once:
                        gap = token
            if gaps:
                site, token = zip(*gaps)
                low, high = zip(*gaps.values())
                yield pa.record_batch([pa.array(site, pa.string()), *(pa.array(c, pa.int64()) for c in (token, low, high))],
                                      names=["site", "token", "low", "high"])

    rows = known.select("site", "html", "tokens", "once").mapInArrow(run, "site string, token bigint, low bigint, high bigint")
    return rows.groupBy("site", "token").agg(F.min("low").alias("low"), F.max("high").alias("high"))


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(site, main, texts) for ``pages`` (site, key, html): the elements that hold a site's articles and the site's own texts."""
    spark = pages.sparkSession
    folder = work_dir(spark, "page-templates")
    _classes(pages).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    _gaps(pages.drop("key"), classes).write.parquet(f"{folder}/gaps")
    valid = (classes.select("site", F.explode("found").alias("t")).select("site", "t.*")
             .join(spark.read.parquet(f"{folder}/gaps"), ["site", "token"]).where("low = high"))
    text = F.max("chars")  # that of the element around all others
    found = valid.groupBy("site").agg(
        text.alias("all"),
        F.collect_list(F.when(F.col("kind") == ARTICLE, F.col("token"))).alias("named"),
        F.collect_list(F.when(F.col("kind") == CONTAINER, F.struct("chars", "token"))).alias("unnamed"),
        F.collect_list(F.when(F.col("kind") == TEXT, F.col("token"))).alias("texts"))
    smallest = F.array_min(F.filter("unnamed", lambda t: t["chars"] >= MAIN_SHARE * F.col("all")))["token"]
    found.select("site", F.when(F.size("named") > 0, F.col("named")).otherwise(F.array_compact(F.array(smallest))).alias("main"),
                 "texts").write.parquet(f"{folder}/templates")
    return spark.read.parquet(f"{folder}/templates")


def article_text(page: Page, main: set[int], texts: set[int]) -> str:
    """The text of a page inside its site's ``main`` elements, without the site's own ``texts``."""
    if not any(role in main for role in page.kinds):  # a page unlike the others of its site
        main = {role for role, kind in page.kinds.items() if kind == ARTICLE} or {0}
    named = any(page.kinds.get(role) == ARTICLE for role in main)
    inside = {0: 0 in main}
    for role in dict.fromkeys(page.order):  # parents come first
        inside[role] = role in main or inside[page.parents[role]]
    blocks = [(role, text) for role, text, links in page.blocks if inside[role] and (named or not links)]
    own = sum(len(text) for role, text in blocks if role in texts)
    # On a site of copies, the articles themselves look like the template.
    if 2 * own < sum(len(text) for _, text in blocks):
        blocks = [(role, text) for role, text in blocks if role not in texts]
    return "\n".join(text for _, text in blocks)


def extract_articles(pages: DataFrame) -> DataFrame:
    """(page_id, url, text): the main text of every page of ``pages`` (page_id, url, html).

    The article is left without menus, headers, footers, sidebars, notices, adverts, forms, scripts, reader
    comments, and texts that the site repeats on most of its pages.  Character references are decoded, white
    space inside a block of text becomes one space, and blocks are joined by line feeds in page order.

    Null and empty pages, and pages without an article, have an empty text.  Pages without a host, and hosts with
    few pages, share one template.  Repeated rows all come back.  Other columns are ignored, and an empty table
    gives an empty result.
    """
    texts = pages.select("page_id", "url", _host(F.col("url")).alias("site"), F.coalesce("html", F.lit("")).alias("html"),
                         F.xxhash64("page_id", "url", "html").alias("key"))
    known, shared = _with_site(texts, deduce_templates(texts.select("site", "key", "html")))
    common = (set(shared["main"]), set(shared["texts"])) if shared else (set(), set())

    def run(batches):
        for batch in batches:
            markup, main, own = (batch.column(c).to_pylist() for c in ("html", "main", "texts"))
            found = [article_text(read_page(h), *(common if m is None else (set(m), set(t)))) for h, m, t in zip(markup, main, own)]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())],
                                  names=["page_id", "url", "text"])

    kind = dict(texts.dtypes)["page_id"]
    return known.select("page_id", "url", "html", "main", "texts").mapInArrow(run, f"page_id {kind}, url string, text string")
