"""Main text of web pages, by templates induced per host.

Each page is parsed to a tree and cut into blocks of text, each known by its
path of tags and classes. A text that stands at the same path on most of a
host's pages that have this path belongs to the host's template; one that
varies is content. All different pages of the host are counted, and pages of
another layout do not disturb, as their paths differ. Elements that mark
menus, adverts, notices, forms and reader comments on any host are left out too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import count

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import slices, table, written

#: Different pages of a host that must have a text at the same path before it counts as template.
LEAST_PAGES = 4
BROADCAST_BYTES = 32 << 20

# Elements without content, without an end tag of their own, and those that stand apart as blocks.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCK = set("address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption "
            "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td "
            "tfoot th thead tr ul".split())
FURNITURE = set("nav header footer aside script style noscript template head title button select option textarea "
                "iframe svg dialog menu object canvas".split())
# Whole class names, ids and roles; parts of names also occur on wrappers and topics ("has-sidebar", "tag-cookies").
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comment-list comments-area "
    "complementary consent contentinfo cookie cookies cookie-banner cookie-consent cookie-notice disqus disqus_thread footer "
    "header main-nav masthead menu modal nav navbar navigation newsletter notice popup promo promoted related related-posts "
    "replies respond search share share-buttons sharing sidebar site-footer site-header site-nav social social-share sponsor "
    "sponsored subscribe toolbar widget".split())
CONTENT = {"article", "main"}
DIGIT = re.compile(r"\d")
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SCOPE = {"table", "td", "th", "html", "button", "ul", "ol", "dl", "select"}


class Node:
    """An element: tag, tag with class, whether it is or is only named as page furniture, and its children (texts as strings)."""

    __slots__ = ("children", "furniture", "key", "named", "tag")

    def __init__(self, tag: str, key: str, furniture: bool, named: bool = False) -> None:
        self.tag, self.key, self.furniture, self.named = tag, key, furniture, named
        self.children: list[Node | str] = []


class Parser(HTMLParser):
    """Builds the tree of a page, closing elements where browsers do."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", "", False)
        self.stack = [self.root]
        self.open: Counter[str] = Counter()  # so that deep nesting costs no search for what is not there

    def close_open(self, tags: set[str], scope: set[str]) -> None:
        """Close the innermost open element of ``tags``, if it lies within ``scope``."""
        if not any(self.open[tag] for tag in tags):
            return
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in tags:
                self.open.subtract(node.tag for node in self.stack[i:])
                del self.stack[i:]
                return
            if self.stack[i].tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in CLOSES:
            self.close_open(CLOSES[tag], SCOPE)
        elif tag in BLOCK and tag != "br":
            self.close_open({"p"}, SCOPE)
        key, furniture, named = tag, tag in FURNITURE, tag == "form"
        if attrs and tag not in ("html", "body"):
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).split()
            # Names with digits mostly number the page, not the layout.
            key = ".".join([tag, *(name for name in names if not DIGIT.search(name))])
            furniture = furniture or any(k == "hidden" for k, _ in attrs)
            named = tag not in CONTENT and (named or not FURNITURE_NAMES.isdisjoint(map(str.lower, names)))
        node = Node(tag, key, furniture, named)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        self.close_open({tag}, set())

    def handle_data(self, data: str) -> None:
        self.stack[-1].children.append(data)


def parsed(html: str | None) -> Node:
    """The tree of a page; cut-off or broken markup gives the tree read so far."""
    parser = Parser()
    parser.feed(html or "")
    parser.close()
    return parser.root


def blocks(root: Node) -> list[tuple[int, bool, str]]:
    """Hash of the path, whether inside an article, and text of each block outside page furniture, in page order."""
    found: list[tuple[int, bool, tuple[int, ...], str]] = []
    text: list[str] = []
    place: tuple[int, bool, tuple[int, ...]] = (0, False, ())
    numbers = count()

    def end() -> None:
        if words := "".join(text).split():
            found.append((*place, " ".join(words)))
        text.clear()

    # With each node: its path, whether it is inside an article, and the elements around it that are named as furniture.
    todo: list[tuple[Node | str | None, int, bool, tuple[int, ...]]] = [(root, 0, False, ())]
    while todo:  # not by recursion: broken pages nest thousands deep
        node, path, inside, named = todo.pop()
        if node is None:
            end()
        elif isinstance(node, str):
            if not text:
                place = (path, inside, named)
            text.append(node)
        elif not node.furniture:
            if node.tag in BLOCK or node.named:
                end()
                todo.append((None, path, inside, named))
                path, inside = xxhash.xxh64_intdigest(node.key, path), inside or node.tag in CONTENT
                if node.named:
                    named = (*named[-9:], next(numbers))
            todo += [(child, path, inside, named) for child in reversed(node.children)]
    end()
    return [(path, inside, text) for path, inside, _, text in unnamed(found)]


def unnamed(found: list[tuple[int, bool, tuple[int, ...], str]]) -> list[tuple[int, bool, tuple[int, ...], str]]:
    """The blocks outside elements that are named as furniture.

    A name alone does not discard the main part of a page: if no article
    stands outside such elements, those that hold one, or half of the text, stay.
    """
    if any(inside and not named for _, inside, named, _ in found) or not any(named for _, _, named, _ in found):
        return [block for block in found if not block[2]]
    sizes: Counter[int] = Counter()
    for _, _, named, text in found:
        sizes.update(dict.fromkeys(named, len(text)))
    half = sum(len(text) for *_, text in found) / 2
    main = {i for _, inside, named, _ in found if inside for i in named} | {i for i, size in sizes.items() if size >= half}
    return [block for block in found if main.issuperset(block[2])]


def host(url: str) -> Column:
    """The host of an address; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^\w+://([^/?#]+)", 1))


def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each page: texts, hashes of their paths and of path with text, and whether inside an article.

    Near copies share the longest block of their article. Its hash stands for the
    page where there is one, so that they count once in the host's template.
    """
    digest = xxhash.xxh64_intdigest
    for batch in slices(batches, "html"):
        offsets, paths, nodes, inside, texts, stories = [0], [], [], [], [], []
        for html, page in zip(batch.column("html").to_pylist(), batch.column("page").to_pylist(), strict=True):
            found = blocks(parsed(html))
            for path, within, text in found:
                paths.append(path >> 1)
                nodes.append(digest(text, path) >> 1)
                inside.append(within)
                texts.append(text)
            offsets.append(len(texts))
            story = max((text for _, within, text in found if within), key=len, default=None)
            stories.append(page if story is None else digest(story) >> 1)
        lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind)) for values, kind in (
            (paths, pa.int64()), (nodes, pa.int64()), (inside, pa.bool_()), (texts, pa.string()))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(stories, pa.int64()), *lists],
                                         ["page_id", "url", "host", "page", "paths", "nodes", "inside", "texts"])


def templates(pages: DataFrame) -> DataFrame:
    """host and template (hashes of its constant blocks), from the blocks of all different pages of each host."""
    found = (pages.where("host <> ''").select("host", "page", "paths", "nodes").dropDuplicates(["host", "page"])
             .select("host", F.explode(F.array_distinct(F.concat(
                 F.arrays_zip("paths", "nodes"),
                 F.transform("paths", lambda path: F.struct(path.alias("paths"), F.lit(-1).cast("long").alias("nodes")))))).alias("at"))
             .groupBy("host", "at.paths", "at.nodes").count().where(F.col("count") >= LEAST_PAGES))
    found = written(found, "counts")
    having = found.where("nodes = -1").select("host", "paths", F.col("count").alias("having"))
    return (found.where("nodes <> -1").join(having, ["host", "paths"]).where("2 * count > having")
            .groupBy("host").agg(F.collect_list("nodes").alias("template")))


def extracted(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html).

    It is what varies between the pages of a host, outside page furniture.
    Where nothing varies, the text of the page's article stays, as it may be a
    copy. Returns page_id, url and text. A NULL or empty page has an empty
    text; a page without an address is read without a template. Repeated rows
    give repeated results, and other columns are ignored.
    """
    pages = written(pages.select("page_id", "url", "html", host("url").alias("host"), F.xxhash64("html").alias("page")).mapInArrow(
        read, "page_id long, url string, host string, page long, paths array<long>, nodes array<long>, "
              "inside array<boolean>, texts array<string>"), "blocks")
    known = written(templates(pages), "templates")
    size = known.agg(F.sum(8 * F.size("template") + F.length("host"))).first()[0] or 0
    joined = pages.join(F.broadcast(known) if size < BROADCAST_BYTES else known, "host", "left")
    varying = F.when(F.col("template").isNull(), F.col("texts")).otherwise(
        F.filter("texts", lambda _, i: ~F.array_contains("template", F.get("nodes", i))))
    article = F.filter("texts", lambda _, i: F.get("inside", i))
    return joined.select("page_id", "url", varying.alias("varying"), article.alias("article")).select(
        "page_id", "url", F.concat_ws("\n", F.when(F.size("varying") > 0, F.col("varying")).otherwise(F.col("article"))).alias("text"))


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every landed page."""
    return extracted(table(spark, data_dir, "pages", "page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))
