"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters per tag, lowered the more of
them stand in links. The main text is the subtree whose children have the largest sum of
densities, and likewise the largest such subtree within every other part of the page that is at least as
dense as the sparsest node between the densest part and the body. Elements that by their tag, role or class hold menus, adverts, forms, comments and the like
are left out before.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*+)>|<!--.*?(?:-->|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
MARK = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup, up to their end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
DROPPED = set("script style textarea title xmp iframe noembed noframes head nav footer aside form template noscript svg math canvas object "
              "audio video button select dialog menu fieldset".split())
BLOCK = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
            "header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split())
#: What an open element of this kind ends at, besides its own end tag.
ENDED_BY = {
    "p": BLOCK - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "optgroup", "legend"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option", "optgroup"},
    "head": {"body"},
}
#: The other way round: open elements that end where an element of this kind begins.
ENDS = defaultdict(list)
for _kind, _enders in ENDED_BY.items():
    for _ender in _enders:
        ENDS[_ender].append(_kind)
#: An implied end stays within these.
SCOPE = set("table ul ol dl div article section main body td th blockquote".split())

DROPPED_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words in a class or id that mark page furniture.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs sidebar "
    "footer masthead cookie cookies consent gdpr notice popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "comment comments disqus respond reply replies widget pagination pager toolbar search".split())
#: Words that say nothing in an id next to those.
NEUTRAL_NAMES = set("area bar block box container content form inner item items left list main outer right section site thread top wrap wrapper".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())


class _Node:
    __slots__ = ("tag", "parent", "chars", "link_chars", "tags", "link_tags", "sum", "density", "own")

    def __init__(self, tag: str, parent: int):
        self.tag, self.parent = tag, parent
        self.chars = self.link_chars = self.tags = self.link_tags = self.own = 0
        self.sum = self.density = 0.0


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in DROPPED or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") and "role" not in attributes and "comment" not in attributes.lower():
        return False
    for name, value in MARK.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id"):
            words = {w.lower() for w in NAME.findall(value)}
            # ids of headings and sections often repeat their titles, so other words in an id speak for content
            if name == "id" and (tag in HEADINGS or words - DROPPED_NAMES - NEUTRAL_NAMES - {"header"}):
                continue
            if words & DROPPED_NAMES or "header" in words and not in_article:
                return True
        elif name == "role" and value.lower() in DROPPED_ROLES or name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        elif name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
    return False


def _tree(page: str) -> tuple[list[_Node], list[tuple[int, int, str]]]:
    """The nodes of a page, parents first, and its texts as ``(node, block number, text)``, both without furniture."""
    nodes, texts, block = [_Node("body", -1)], [], 0
    open_nodes: list[tuple[str, int]] = []  # tag and node; -1 is within furniture
    # places in it by tag, of blocks, and of elements that bound implied ends: a page can leave very many elements open
    places, blocks, scopes = defaultdict(list), [], []
    at = links = 0

    def current() -> int:
        return open_nodes[-1][1] if open_nodes else 0

    def close(down_to: int) -> None:
        nonlocal links
        for tag, node in open_nodes[down_to:]:
            links -= tag == "a" and node >= 0
            places[tag].pop()
        for held in (blocks, scopes):
            while held and held[-1] >= down_to:
                held.pop()
        del open_nodes[down_to:]

    def text(end: int) -> None:
        if end > at and (node := current()) >= 0:
            content = html.unescape(page[at:end])
            texts.append((node, block, content))
            n = len(content) - content.count(" ") if not content.isspace() else 0
            nodes[node].own += n
            nodes[node].link_chars += n if links else 0

    while found := TAG.search(page, at):
        text(found.start())
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        if not tag:
            continue
        is_block = tag in BLOCK
        block += is_block
        if found[1] or found[4]:
            # the end tag of an inline element doesn't end blocks
            if places[tag] and (is_block or places[tag][-1] > (blocks[-1] if blocks else -1)):
                close(places[tag][-1])
            continue
        ended = max((places[kind][-1] for kind in ENDS.get(tag, ()) if places[kind]), default=-1)
        if ended >= (scopes[-1] if scopes else 0):
            close(ended)
        parent = current()
        if tag in VOID:
            if parent >= 0:
                nodes[parent].tags += 1
                if tag == "br":
                    texts.append((parent, block, " "))
            continue
        if parent >= 0 and tag not in ("html", "body"):
            if _is_furniture(tag, found[3] or found[6] or "", in_article=bool(places["article"] or places["main"])):
                parent = -1
            else:
                nodes.append(_Node(tag, parent))
                parent = len(nodes) - 1
        nodes[0].tags += parent < 0 and tag not in RAW  # furniture makes the body sparser than the main text
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        places[tag].append(len(open_nodes))
        if is_block:
            blocks.append(len(open_nodes))
        if tag in SCOPE:
            scopes.append(len(open_nodes))
        open_nodes.append((tag, parent))
        links += tag == "a" and parent >= 0
    text(len(page))
    return nodes, texts


def _densities(nodes: list[_Node]) -> None:
    for node in nodes:
        node.chars += node.own
        node.tags += 1
        node.link_tags += node.tag == "a"
    for node in reversed(nodes[1:]):
        up = nodes[node.parent]
        for name in ("chars", "link_chars", "tags", "link_tags"):
            setattr(up, name, getattr(up, name) + getattr(node, name))
    body = nodes[0]
    for node in reversed(nodes):
        if node.chars:
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + body.link_chars / max(1, body.chars) * node.chars + math.e)
            ratio = node.chars / max(1, node.link_chars) * node.tags / max(1, node.link_tags)
            node.density = node.chars / node.tags * math.log(max(math.e, ratio)) / base
        node.sum += node.density if node.tags == 1 else node.own  # text of its own counts like a child
        if node.parent >= 0:
            nodes[node.parent].sum += node.density


def _main_nodes(nodes: list[_Node]) -> set[int]:
    """The roots of the main text: from the body down through all nodes at or above the threshold, the node with the largest sum within each.

    The threshold is the least density between the node with the largest sum of all and the body. Here density is plain
    characters per tag, as the composite one grows with the size of a node and would leave out the smaller parts of a text.
    """
    density = [(node.chars - node.link_chars) / node.tags for node in nodes]
    largest = list(range(len(nodes)))  # by node: the one with the largest sum within it
    for i in range(len(nodes) - 1, 0, -1):
        up = nodes[i].parent
        largest[up] = max(largest[up], largest[i], key=lambda k: (nodes[k].sum, -k))
    node, least = largest[0], math.inf
    while node >= 0:
        least, node = min(least, density[node]), nodes[node].parent
    dense, found, author = [False] * len(nodes), set(), [-1] * len(nodes)
    for i, node in enumerate(nodes):
        dense[i] = density[i] >= least and (node.parent < 0 or dense[node.parent])
        if dense[i]:
            found.add(largest[i])
        # the outermost article or main element around a node
        author[i] = author[node.parent] if node.parent >= 0 and author[node.parent] >= 0 else i if node.tag in ("article", "main") else -1
    if author[largest[0]] >= 0:  # the author's own mark of the main text
        return {author[i] for i in found if author[i] >= 0}
    return found


def main_text(page: str | None) -> str:
    """The main text of a page: blocks in page order, parted by an empty line; empty if there is none.

    Character references are decoded, and white space within a block becomes one space.
    """
    if not page:
        return ""
    nodes, texts = _tree(page)
    _densities(nodes)
    main, inside = _main_nodes(nodes), [False] * len(nodes)
    for i, node in enumerate(nodes):
        inside[i] = i in main or node.parent >= 0 and inside[node.parent]
    blocks: dict[int, list[str]] = {}
    for node, block, content in texts:
        if inside[node]:
            blocks.setdefault(block, []).append(content)
    return "\n\n".join(filter(None, (" ".join("".join(parts).split()) for parts in blocks.values())))


def extract_text(df: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns of every row of ``df`` with its page's main text as ``text``.

    Null and empty pages, and those without a main text, give an empty text. Repeated rows each give one. A column of ``df`` that is called ``text`` can't be kept.
    """
    kept = df.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    names = [*kept.columns, "text"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array([main_text(x.as_py()) for x in batch.column(len(names) - 1)], pa.string())], names=names)

    return df.select(*keep, html_col).mapInArrow(extract, f"{schema}, text string")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
