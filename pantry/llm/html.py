"""Main text of web pages, by removal of site templates.

Every page is parsed into elements, each with a hash of its whole subtree.  Spark
counts per host on how many pages a subtree occurs; those on a fair share of the
host's pages are its template (menus, banners, legal lines) and are deleted,
together with elements whose tag or class says they are not content.

Articles quote and repeat each other, so inside ``article`` and ``main`` elements
only a block on at least half of the host's pages is template, such as a sign-up
box.  Pages with one headline are versions of one article: the headline that
repeats a block most is left out when its share is taken.

The share that makes a template also bounds the list of a host's templates: with
``e`` elements on a mean page it has at most ``e / share`` entries, however many
pages the host has.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.llm.rows import map_texts
from pantry.sources.workdir import new_output_dir

#: A comment, declaration, element with raw text, or tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strong sub sup time tt u var wbr img").split())
NOT_CONTENT = frozenset("nav footer aside form button select iframe svg menu dialog head object canvas".split())
#: Class, id or role names of elements that are not content.
NOISE = re.compile(r"ads?|advert\w*|sponsor\w*|banner|menu|nav\w*|sidebar|footer|cookies?|notice|consent|popup|modal|"
                   r"newsletter|subscribe|social|share|related|comments?|replies|breadcrumbs?|promo|complementary|contentinfo",
                   re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
#: Start tags that end an open element of the same kind, and what keeps them apart.
SIBLINGS = {t: {t} for t in ("p", "li", "option", "tr")} | {t: {"td", "th"} for t in ("td", "th")} \
    | {t: {"dt", "dd"} for t in ("dt", "dd")}
WALLS = frozenset("article main section div body table ul ol dl tr td th blockquote aside nav footer header form".split())

#: What is never template by itself inside content: a cell or a word means something
#: only beside its neighbours.
PARTS = INLINE | VOID | frozenset("article main head li dt dd tr td th thead tbody tfoot caption colgroup".split())


def noise_of(attributes: str) -> int:
    """2 if a class, id or role is a noise name, 1 if only a part of one is, as in ``share-price``."""
    if not NOISE.search(attributes):
        return 0
    names = [name for attribute, value in ATTRIBUTE.findall(attributes) if attribute.lower() in ("class", "id", "role")
             for name in value.strip("\"'").split()]
    if any(map(NOISE.fullmatch, names)):
        return 2
    return int(any(NOISE.fullmatch(part) for name in names for part in re.split("[-_]+", name)))


class Element:
    """An element with its children (elements and text) and a hash of its subtree."""
    __slots__ = ("tag", "noise", "children", "digest")

    def __init__(self, tag: str, noise: int = 0):
        self.tag, self.noise, self.children, self.digest = tag, noise, [], 0

    def mostly_links(self) -> bool:
        """Whether more than half of the text stands in links and buttons."""
        sizes, todo = [0, 0], [(self, False)]
        while todo:
            item, linked = todo.pop()
            if isinstance(item, str):
                sizes[linked] += len(item.strip())
            else:
                todo += [(c, linked or item.tag in ("a", "button")) for c in item.children]
        return sizes[True] > sizes[False]


def parse(page: str) -> Element:
    """The page as a tree; unclosed elements end where their parent does."""
    root = Element("")
    opened, names, at = [root], Counter(), 0

    def close() -> None:
        done = opened.pop()
        names[done.tag] -= 1
        digest = xxhash.xxh64(done.tag)
        for child in done.children:
            digest.update(child.strip() if isinstance(child, str) else child.digest.to_bytes(8, "big"))
        done.digest = digest.intdigest()

    for found in MARKUP.finditer(page):
        if found.start() > at:
            opened[-1].children.append(page[at:found.start()])
        at = found.end()
        name = found[3]
        if not name:
            continue
        name = name.lower()
        if found[2]:
            if names[name] > 0:
                while opened[-1].tag != name:
                    close()
                close()
            continue
        ends = SIBLINGS.get(name, {"p"} if name not in INLINE and name not in VOID else ())
        if any(names[e] > 0 for e in ends):
            depth = len(opened) - 1
            while depth and opened[depth].tag not in ends and opened[depth].tag not in WALLS - set(ends):
                depth -= 1
            if opened[depth].tag in ends:
                while len(opened) > depth:
                    close()
        element = Element(name, noise_of(found[4]) if found[4] else 0)
        opened[-1].children.append(element)
        if name not in VOID and not found[4].endswith("/"):
            opened.append(element)
            names[name] += 1
    if at < len(page):
        opened[-1].children.append(page[at:])
    while opened:
        close()
    return root


def template_key(e: Element, inside: bool) -> int:
    """The subtree's hash as a signed 64-bit number, another one inside content."""
    signed = e.digest - (e.digest >> 63 << 64)
    return ~signed if inside else signed


def subtree_keys(page: str) -> tuple[set[int], set[int], int]:
    """Keys of all subtrees outside content elements, of the blocks inside them, and
    a hash of the content's headline, or of all content if it has none."""
    outside, within, headline, content = set(), set(), None, xxhash.xxh64()
    todo = [(parse(page), False)]
    while todo:
        e, inside = todo.pop()
        for child in e.children:
            if isinstance(child, str) or child.tag == "head":
                continue
            if child.tag in ("article", "main"):
                if not inside:
                    content.update(child.digest.to_bytes(8, "big"))
                todo.append((child, True))
                continue
            if not inside:
                outside.add(template_key(child, False))
            elif child.tag not in PARTS:
                within.add(template_key(child, True))
                if child.tag == "h1" and headline is None:
                    headline = template_key(child, False)
            todo.append((child, inside))
    return outside, within, content.intdigest() >> 1 if headline is None else headline


def main_text(page: str, templates: frozenset[int] | set[int] = frozenset()) -> str:
    """Text of the page's content, blocks joined by one space."""
    root = parse(page)

    def dropped(e: Element, inside: bool) -> bool:
        # Inside content a name that is noise in part needs a second sign.
        noise = e.noise == 2 or (e.noise == 1 and (not inside or e.mostly_links()))
        return (e.tag in NOT_CONTENT or noise or (e.tag == "header" and not inside)
                or (not inside and e.tag not in ("html", "body", "article", "main")
                    and template_key(e, False) in templates))

    for wanted in ("article", "main", ""):
        starts, todo = [], [root]
        while todo:
            e = todo.pop()
            if e.tag == wanted:
                starts.append(e)
            elif not (e.tag in NOT_CONTENT or e.noise):
                todo += [c for c in reversed(e.children) if not isinstance(c, str)]
        if starts:
            break
    blocks, text = [], []
    # Elements wait as (element, inside content); None ends a block.
    todo = [(e, bool(wanted)) for e in reversed(starts)]
    while todo:
        item, inside = todo.pop()
        if item is None:
            blocks.append("".join(text))
            text = []
        elif isinstance(item, str):
            text.append(item)
        elif item.tag in ("br", "hr"):
            text.append(" ")
        elif not dropped(item, inside):
            edge = [(None, inside)] if item.tag not in INLINE else []
            if inside and item.tag not in PARTS and template_key(item, True) in templates:
                todo += edge
                continue
            inside = inside or item.tag in ("article", "main")
            todo += edge + [(c, inside) for c in reversed(item.children)] + edge
    blocks.append("".join(text))
    return " ".join(filter(None, (" ".join(unescape(b).split()) for b in blocks)))


def host(url: Column) -> Column:
    """Host name of a URL in lower case; empty for NULL or anything without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def site_templates(pages: DataFrame, share: float = 0.2, at_least: int = 3, url: str = "url",
                   html: str = "html", content_share: float = 0.5) -> DataFrame:
    """``host`` and ``templates``: keys of the subtrees found on at least ``share`` of
    the host's pages and on ``at_least`` pages; inside content, on ``content_share`` of
    the pages and under ``at_least`` headlines."""
    source = pages.select(host(F.col(url)).alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))

    def count(batches):
        for batch in batches:
            seen = Counter()
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                outside, within, headline = subtree_keys(page.as_py())
                seen.update((site, k, None) for k in outside)
                seen.update((site, k, headline) for k in within)
            sites, keys, headlines = zip(*seen) if seen else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                pa.array(sites, pa.string()), pa.array(keys, pa.int64()), pa.array(headlines, pa.int64()),
                pa.array(list(seen.values()), pa.int64())], ["host", "subtree", "headline", "pages"])

    # One headline's pages are summed first, so a block on all pages of a large host is spread over tasks.
    counts = (source.mapInArrow(count, "host string, subtree bigint, headline bigint, pages bigint")
              .groupBy("host", "subtree", "headline").agg(F.sum("pages").alias("pages"))
              .groupBy("host", "subtree").agg(F.sum("pages").alias("pages"), F.max("pages").alias("most"),
                                              F.count("headline").alias("headlines"))
              .where((F.col("pages") >= at_least) & ((F.col("headlines") == 0) | (F.col("headlines") >= at_least))))
    # Host sizes come from a scan of the URLs alone, so pages are parsed once here.
    sizes = pages.groupBy(host(F.col(url)).alias("host")).agg(F.count("*").alias("all"))
    kept = counts.join(sizes, "host").where(F.when(
        F.col("headlines") == 0, F.col("pages") >= share * F.col("all")).otherwise(
        F.col("pages") - F.col("most") >= content_share * (F.col("all") - F.col("most"))))
    return kept.groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def extract_main_text(pages: DataFrame, keep: list[str], url: str = "url", html: str = "html") -> DataFrame:
    """``keep`` columns and ``text`` of every page; empty for a NULL or empty page.

    Pages of a host with few pages lose only what tags and classes mark.
    """
    # Spark knows the size of a written table: while it is small, pages stay where they are.
    folder = new_output_dir(pages.sparkSession, "site-templates")
    (site_templates(pages, url=url, html=html).withColumnsRenamed({"host": "__host", "templates": "__templates"})
     .write.parquet(folder))
    placed = pages.select(*keep, F.col(html).alias("__html"), host(F.col(url)).alias("__host")).join(
        pages.sparkSession.read.parquet(folder), "__host", "left")
    listed = F.coalesce(F.array_join(F.col("__templates").cast("array<string>"), ","), F.lit(""))
    known: dict[str, frozenset[int]] = {}

    def per_page(value: str) -> tuple[str]:
        ids, _, page = value.partition("\n")
        if ids not in known:
            known[ids] = frozenset(map(int, filter(None, ids.split(","))))
        return (main_text(page, known[ids]),)

    # Templates and page travel as one value, a line each.
    return map_texts(placed.select(*keep, F.concat(listed, F.lit("\n"), F.coalesce("__html", F.lit(""))).alias("__page")),
                     keep, lambda: per_page, "text string", "__page")
