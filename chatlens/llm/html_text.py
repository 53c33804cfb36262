"""Main text of web pages, without what a site repeats on its pages.

Pages are read as trees of elements.  A first pass names every element by a hash
of its content and counts the names per host; what recurs on a large share of a
host's pages is part of the site's template.  Pages with the same main text count
as one, so an article that is stored many times is no template.  A second pass drops templates,
together with elements that say what they are (navigation, footers, forms and so
on), and returns the blocks of text that are left.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.graph import cut_lineage, small_side
from chatlens.llm.words import bounded
from chatlens.sources.tables import table_path

#: An element is a template if it recurs on so large a share of a host's different pages, and on so many of them.
TEMPLATE_SHARE = 0.4
TEMPLATE_PAGES = 10

#: Elements that end a block of text before and after them.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup; it runs to their end tag.
RAW = frozenset("iframe noembed noframes noscript script style template textarea title xmp".split())
#: Elements that never belong to the main text.
DROPPED = frozenset(
    "aside button canvas datalist dialog footer form head header input menu nav object optgroup search select svg video audio".split()
)
#: Words in class, id and role attributes that mark elements as something other than main text.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus discussion footer header menu modal nav navbar navigation newsletter
    notice notices popup promo promotion related replies respond share sharing sidebar signup social sponsor sponsored
    subscribe subscription toolbar widget""".split()
)
#: Elements that hold the main text if a page has any; marks do not apply to them.
MAIN = frozenset(("article", "main"))
_WHOLE = frozenset(("html", "body", *MAIN))

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.DOTALL
)
_NAMED = re.compile(r"""(?:^|[\s"'])(class|id|role|hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_PARTS = re.compile(r"[^a-z]+")
#: What a start tag closes if it is open: the same kind of item, or a paragraph.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_NOT_P, _LISTS = frozenset(BLOCKS - {"p"}), frozenset(("ul", "ol", "dl", "table"))


class Element:
    """An element with its children in order: elements and pieces of decoded text."""

    __slots__ = ("tag", "children", "dropped", "name")

    def __init__(self, tag: str, dropped: bool = False):
        self.tag, self.children, self.dropped, self.name = tag, [], dropped, 0


def _is_dropped(tag: str, attributes: str) -> bool:
    if tag in DROPPED:
        return True
    if not attributes or tag in _WHOLE:
        return False
    for key, value in _NAMED.findall(attributes):
        if key.lower() == "hidden" or not MARKS.isdisjoint(_PARTS.split(value.lower())):
            return True
    return False


def _cut(stack: list[Element], at: int, opened: Counter[str]) -> None:
    opened.subtract(node.tag for node in stack[at:])
    del stack[at:]


def _close(stack: list[Element], opened: Counter[str], tags: tuple[str, ...], within: frozenset[str]) -> None:
    """Close the innermost open element of ``tags``, unless one of ``within`` is opened inside it."""
    for at in range(len(stack) - 1, 0, -1) if any(opened[tag] for tag in tags) else ():
        if stack[at].tag in tags:
            _cut(stack, at, opened)
            return
        if stack[at].tag in within:
            return


def parse(page: str) -> Element:
    """Read a page as a tree.  End tags that are missing or that match nothing are tolerated."""
    last = page.rfind(">")  # after it there can only be text and a comment without end
    page = page[: last + 1] + page[last + 1 :].partition("<!--")[0]
    root = Element("")
    stack, opened, at, size = [root], Counter(), 0, len(page)
    while at < size:
        found = _MARKUP.search(page, at) if at <= last else None
        text = page[at : found.start() if found else size]
        if text:
            stack[-1].children.append(entities.unescape(text))
        if not found:
            break
        at = found.end()
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3]
        if not tag:
            continue
        if end:
            for depth in range(len(stack) - 1, 0, -1) if opened[tag] else ():
                if stack[depth].tag == tag:
                    _cut(stack, depth, opened)
                    break
            continue
        if tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = closing.end() if closing else size
            continue
        if tag in BLOCKS:
            _close(stack, opened, ("p",), _NOT_P)
        if tag in _SIBLINGS:
            _close(stack, opened, _SIBLINGS[tag], _LISTS)
        node = Element(tag, _is_dropped(tag, attributes))
        stack[-1].children.append(node)
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
            opened[tag] += 1
    return root


def name_elements(node: Element) -> list[int]:
    """Name block elements by a hash of their content; returns the names of all that have text."""
    names: list[int] = []
    # Open elements, each with the texts of the block that it belongs to; inner blocks count by their names.
    opened: list[tuple[Element, Iterator, list[str]]] = [(node, iter(node.children), [])]
    while opened:
        node, rest, texts = opened[-1]
        for child in rest:
            if isinstance(child, Element):
                opened.append((child, iter(child.children), [] if child.tag in BLOCKS else texts))
                break
            texts.append(child)
        else:
            opened.pop()
            if node.tag in BLOCKS:
                content = " ".join("".join(texts).split())
                if content:
                    node.name = xxhash.xxh64_intdigest(f"{node.tag}\x00{content}") - (1 << 63)
                    names.append(node.name)
                if opened:
                    opened[-1][2].append(f"<{node.name}>")
    return names


def _blocks(node: Element, templates: frozenset[int], lines: list[list[str]]) -> None:
    opened = [(iter(node.children), False)]
    while opened:
        rest, is_block = opened[-1]
        for child in rest:
            if not isinstance(child, Element):
                lines[-1].append(child)
            elif child.tag == "br":
                lines[-1].append(" ")
            elif not child.dropped and not (templates and child.name in templates):
                opened.append((iter(child.children), child.tag in BLOCKS))
                if child.tag in BLOCKS:
                    lines.append([])
                break
        else:
            opened.pop()
            if is_block:
                lines.append([])


def _main_parts(node: Element) -> list[Element]:
    found, opened = [], [iter(node.children)]
    while opened:
        for child in opened[-1]:
            if isinstance(child, Element) and not child.dropped:
                if child.tag not in MAIN:
                    opened.append(iter(child.children))
                    break
                found.append(child)
        else:
            opened.pop()
    return found


def main_text(root: Element, templates: frozenset[int] = frozenset()) -> str:
    """Text blocks of the page's article, or of its whole body if it marks no article, one per line."""
    lines: list[list[str]] = [[]]
    for part in _main_parts(root) or [root]:
        lines.append([])
        _blocks(part, templates, lines)
    joined = (" ".join("".join(line).split()) for line in lines)
    return "\n".join(line for line in joined if line)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without its port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _list_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page, a hash of its main text and the names of its elements."""
    for whole in batches:
        for batch in bounded(whole, "html"):
            contents, names = [], []
            for page in batch["html"].to_pylist():
                root = parse(page or "")
                names.append(sorted(set(name_elements(root))))
                contents.append(xxhash.xxh64_intdigest(main_text(root)) - (1 << 63))
            columns = [batch["host"], pa.array(contents, pa.int64()), pa.array(names, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "content", "names"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in bounded(whole, "html"):
            texts = []
            for page, names in zip(batch["html"].to_pylist(), batch["templates"].to_pylist()):
                root = parse(page or "")
                if names:
                    name_elements(root)
                # A page of nothing but templates is kept whole, as it may be an article with many variants.
                texts.append(main_text(root, frozenset(names or ())) or main_text(root))
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])


def site_templates(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """Per host, the names of elements on at least ``share`` of its pages and on ``least`` pages.

    Pages of a host with the same main text are one page, with the elements of one of them.
    A host has at most ``elements per page / share`` of them, however many pages it has.
    """
    named = pages.select(host_of(F.col("url")).alias("host"), "html")
    listed = named.mapInArrow(_list_elements, "host string, content long, names array<long>")
    different = cut_lineage(listed.groupBy("host", "content").agg(F.min("names").alias("names")))
    sizes = different.groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("all"))
    counts = different.select("host", F.explode("names").alias("name"))
    counts = counts.groupBy("host", "name").agg(F.count("*").alias("pages")).where(F.col("pages") >= least)
    common = counts.join(sizes, F.col("host") == F.col("_host")).where(F.col("pages") >= share * F.col("all"))
    return common.where("host != ''").groupBy("host").agg(F.collect_set("name").alias("templates"))


def extract_text(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_PAGES) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``, one row per input row.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  A null or empty html has an empty
    text.  Pages without a host in their URL have no templates.
    """
    templates = cut_lineage(site_templates(pages, share, least)).withColumnRenamed("host", "_host")
    named = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    joined = named.join(small_side(templates), F.col("host") == F.col("_host"), "left")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema.fields}
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    found = joined.select("page_id", "url", "html", "templates").mapInArrow(_extract, schema)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(spark.read.parquet(table_path(folder, "pages")))
