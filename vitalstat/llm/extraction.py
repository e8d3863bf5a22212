"""Main text of web pages by wrapper induction.

Pages of one host are filled from one template. Each page's tree of blocks is aligned
with the tree of a reference page of its host by simple tree matching. Blocks that
say the same wherever they are matched, on a good share of the host's pages, belong to
the template; the others are slots. A page's content is what fills its slots, inside the article if there is one,
without the parts that HTML itself marks as navigation, forms, adverts and the like.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vitalstat.llm.columns import unused_name
from vitalstat.llm.storage import stored

LEAST_PAGES = 3
LEAST_PAGES_AMID = 6  # for one of several neighbouring blocks, since few articles may share a paragraph
DEEPEST = 100
TEMPLATE_SHARE = 0.5
WHOLE_PAGE = -1  # stands for a page among its blocks, to count pages
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|title)\b.*?(?:</\1\s*>|$)|<[!?][^>]*(?:>|$)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|$)", re.DOTALL | re.IGNORECASE)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
# Elements within a line of text, elements without content, and those that are never article text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("nav footer aside form button select dialog menu head".split())
# Words in the class names that authors give to such parts, and words that may stand beside them there.
ASIDE_WORDS = re.compile(
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|disclaimer|footer|masthead|menu|modal|nav\w*|newsletter|"
    r"notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget")
LAYOUT_WORDS = re.compile(
    r"|\d+|area|bar|block|bottom|box|buttons?|container|form|global|header|icons?|inner|items?|left|links?|list|main|media|outer|page|panel|"
    r"primary|right|secondary|section|signup|site|slot|text|top|unit|wrap|wrapper")
PARAGRAPH_ENDS = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Node:
    """An element with its own text blocks; equal neighbours without elements are one node."""

    label: str
    aside: bool = False
    article: bool = False
    texts: list[tuple[int, str]] = field(default_factory=list)  # (place in the page, text)
    children: list[Node] = field(default_factory=list)


def names_aside(names: str) -> bool:
    """Whether a class name, id or role as a whole names a part beside the article."""
    return any(
        any(map(ASIDE_WORDS.fullmatch, words)) and all(ASIDE_WORDS.fullmatch(w) or LAYOUT_WORDS.fullmatch(w) for w in words)
        for words in (re.split("[_-]", name) for name in names.lower().split()))


def parse(page: str) -> Node:
    """The tree of a page's block elements; markup that is cut off or unclosed ends with the page.

    Names never set aside the page's first article, nor what it stands in. Elements more
    than ``DEEPEST`` levels down become neighbours.
    """
    root = Node("")
    stack, waiting, place, article_seen = [root], [], 0, False

    def end_block() -> None:
        nonlocal place
        text = " ".join(html.unescape("".join(waiting)).split()) if waiting else ""
        waiting.clear()
        if text:
            stack[-1].texts.append((place, text))
            place += 1

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            waiting.append(page[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in VOID:
            waiting.append(" ")
            if tag == "hr":
                end_block()
            continue
        names = "" if token[2] or not token[4] else " ".join(m.strip("\"'") for m in MARKS.findall(token[4]))
        first_article = tag in ("article", "main") and not token[2] and not article_seen
        named = bool(names) and tag not in ("html", "body") and not first_article and names_aside(names)
        aside = tag in ASIDE or named or tag == "header" and not any(n.article for n in stack)
        if tag in INLINE and not aside and not (token[2] and any(n.label.split(" ")[0] == tag for n in stack)):
            continue
        end_block()
        if token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].label.split(" ")[0] == tag:
                    del stack[depth:]
                    break
            continue
        closed = SIBLINGS.get(tag, {"p"} if tag in PARAGRAPH_ENDS else ())
        while len(stack) > 1 and stack[-1].label.split(" ")[0] in closed:
            stack.pop()
        if first_article and not any(n.label.split(" ")[0] in ASIDE for n in stack):
            article_seen = True
            for outer in stack:
                outer.aside = False
        node = Node(f"{tag} {names}".strip(), aside or stack[-1].aside, stack[-1].article or tag in ("article", "main"))
        stack[min(len(stack), DEEPEST) - 1].children.append(node)
        stack.append(node)
    if at < len(page) and not re.match(r"<[a-zA-Z/!?]", page[at:]):
        waiting.append(page[at:])
    end_block()
    return folded(root)


def folded(node: Node) -> Node:
    """The tree with runs of equal childless neighbours, such as paragraphs, as one node."""
    children: list[Node] = []
    for child in map(folded, node.children):
        if children and not child.children and not children[-1].children and children[-1].label == child.label:
            children[-1].texts += child.texts
        else:
            children.append(child)
    node.children = children
    return node


def outline(node: Node) -> list:
    """A tree's labels only, for storing a reference page."""
    return [node.label, [outline(c) for c in node.children]]


def numbered(shape: list, first: int = 0) -> tuple[tuple, int]:
    """(label, number, children) in page order, and the next free number."""
    children, after = [], first + 1
    for child in shape[1]:
        node, after = numbered(child, after)
        children.append(node)
    return (shape[0], first, children), after


def match(node: Node, reference: tuple) -> tuple[int, list[tuple[Node, int]]]:
    """Simple tree matching: the largest number of nodes that pair up without crossing,
    parents before children, and those pairs."""
    if node.label != reference[0]:
        return 0, []
    rows = [(0, [])] * (len(reference[2]) + 1)
    for child in node.children:
        new = [(0, [])]
        for k, other in enumerate(reference[2]):
            best = max(new[k], rows[k + 1], key=lambda m: m[0])
            size, pairs = match(child, other)
            if size and rows[k][0] + size > best[0]:
                best = (rows[k][0] + size, rows[k][1] + pairs)
            new.append(best)
        rows = new
    return rows[-1][0] + 1, [(node, reference[1]), *rows[-1][1]]


def digest(text: str) -> int:
    """A 64-bit number for a block's words."""
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def content(root: Node, template: set[int]) -> str:
    """Blocks of the article, or else of the page, in page order; ``template`` has the
    places of blocks to leave out."""
    found: list[tuple[int, str]] = []
    whole: list[tuple[int, str]] = []
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if not node.aside:
            (found if node.article else whole).extend(block for block in node.texts if block[0] not in template)
            waiting += node.children
    return "\n".join(text for _, text in sorted(found or whole))


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without its port; '' for null or no host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with ``text``: the main text of each whole page, '' where it has none.

    Blocks are joined by a line feed. Pages without a URL count as one host. A host
    needs ``LEAST_PAGES`` different pages and varying article text for a template, which
    holds what at least ``TEMPLATE_SHARE`` of them say; copies of a page count once.
    Without a template, only what HTML marks as beside the article is left out. An input
    column ``text`` is replaced.
    """
    host = unused_name(pages, "host_")
    hosted = pages.withColumn(host, host_of(F.col(f"`{url}`")))

    def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[str, tuple[int, str]] = {}
            for name, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if name not in best or key < best[name][0]:
                    best[name] = key, text
            shapes = [json.dumps(outline(parse(text))) for _, text in best.values()]
            yield pa.RecordBatch.from_pydict({"host": pa.array(list(best), pa.string()), "key": pa.array([k for k, _ in best.values()], pa.int64()),
                                              "shape": pa.array(shapes, pa.string())})

    filled = hosted.where(F.col(f"`{page}`").isNotNull()).select(host, page)
    references = stored(filled.select(host, F.xxhash64(f"`{page}`"), f"`{page}`").mapInArrow(
        outlines, "host string, key long, shape string").groupBy("host").agg(F.min_by("shape", F.struct("key", "shape")).alias("shape")))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[str, tuple] = {}
        for batch in batches:
            said: set[tuple[str, int, int, int, bool, bool]] = set()
            for name, shape, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                if shape not in shapes:
                    shapes[shape] = numbered(json.loads(shape))[0]
                said.add((name, key, WHOLE_PAGE, 0, False, False))
                for node, number in match(parse(text), shapes[shape])[1]:
                    if not node.aside:
                        said.update((name, key, number, digest(block), node.article, len(node.texts) > 1) for _, block in node.texts)
            if said:
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                    zip(*said), (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_()))], ["host", "page", "node", "words", "article", "amid"])

    reference = references.withColumnRenamed("host", "of")
    blocks = stored(filled.join(reference, F.col(host) == F.col("of")).select(host, "shape", F.xxhash64(f"`{page}`"), f"`{page}`").mapInArrow(
        aligned, "host string, page long, node int, words long, article boolean, amid boolean").groupBy("host", "node", "words").agg(
        F.count_distinct("page").alias("pages"), F.max("article").alias("article"), F.max("amid").alias("amid")))
    hosts = blocks.groupBy(F.col("host").alias("of")).agg(
        F.max(F.when(F.col("node") == WHOLE_PAGE, F.col("pages"))).alias("all"),
        F.min(F.when(F.col("article"), F.col("pages"))).alias("rarest")
    ).select("of", "all", (F.col("rarest") < TEMPLATE_SHARE * F.col("all")).alias("varies"))
    repeated = blocks.where((F.col("node") != WHOLE_PAGE) & (F.col("pages") >= F.when(F.col("amid"), LEAST_PAGES_AMID).otherwise(LEAST_PAGES)))
    templates = repeated.join(hosts, F.col("host") == F.col("of")).where(F.col("varies") & (F.col("pages") >= TEMPLATE_SHARE * F.col("all"))).groupBy(
        "host").agg(F.collect_list(F.array(F.col("node").cast("long"), "words")).alias("template"))
    wrappers = stored(references.join(templates, "host", "left").select(
        F.col("host").alias("of"), F.to_json(F.struct("shape", "template")).alias("wrapper")))
    known: dict[str, tuple] = {}

    @F.arrow_udf(StringType())
    def main_text(texts: pa.Array, wrappers: pa.Array) -> pa.Array:
        found = []
        for text, wrapper in zip(texts.to_pylist(), wrappers.to_pylist()):
            root, template = parse(text or ""), set()
            if wrapper and text:
                if wrapper not in known:
                    w = json.loads(wrapper)
                    known[wrapper] = numbered(json.loads(w["shape"]))[0], frozenset(map(tuple, w.get("template") or ()))
                shape, constant = known[wrapper]
                if constant:
                    template = {at for node, number in match(root, shape)[1] for at, block in node.texts if (number, digest(block)) in constant}
            found.append(content(root, template))
        return pa.array(found, pa.string())

    of, wrapper = unused_name(hosted, "of_"), unused_name(hosted, "wrapper_")
    return hosted.join(wrappers.toDF(of, wrapper), F.col(host) == F.col(of), "left").select(
        *(F.col(f"`{c}`") for c in pages.columns if c.lower() != "text"), main_text(F.col(f"`{page}`"), F.col(wrapper)).alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
