"""Main text of web pages, from the containers that the pages of a host agree on.

Pages of one host mostly share a layout. Every page looks for the container of its whole article and
votes for its path, written as tags and classes without numbers. Spark adds the votes up for
each host, and every page is read again at the path that won. So a short article beside a long
advertisement is still found. A page without the winning path uses its own container.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from martwright.llm.batches import add_columns, keep, slices
from martwright.llm.urls import host

# A comment, a declaration, or a tag with its attributes; an unclosed quote ends at the next ">".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""([^\s"'=<>/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style noscript template iframe textarea title svg math".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Blocks of running text; the others hold blocks.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption summary address tr".split())
# Start tags that end an open element of these kinds, up to the nearest element that holds blocks.
ENDS_P = BLOCKS - {"body", "html", "tbody", "thead", "tfoot", "tr", "caption"}
ENDS_OWN_KIND = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}

NOT_ARTICLE = frozenset("nav footer aside button select menu dialog head".split())
# Words in class names, ids and roles of elements that mostly lie beside the article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo promoted recommended related search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Within an article, a name says so only if it has no other words than these besides.
NEUTRAL = frozenset(
    "area articles bar block box container content group inner item items left link links list main outer panel "
    "posts right section top bottom widget wrap wrapper".split()
)
# A page may head its article with these, so they only count as beside it elsewhere.
PAGE_HEAD = frozenset(["header"])
# Readers may write more than the author.
COMMENTS = frozenset("comment comments disqus".split())
# Share of the text that makes a container the place to look for the article.
NEARLY_ALL = 0.9


@dataclass(slots=True)
class Named:
    """An element whose name says that it lies beside the article, which its content may disprove."""

    words: frozenset[str]
    path: str
    outer: Named | None  # the next one around it
    kept: bool = False
    held: int = 0  # length of the running text in it


@dataclass(slots=True)
class Element:
    tag: str
    path: str  # tags and classes from the root down
    beside: bool
    within: int  # 2 in an article element, 1 in main, else 0
    named: Named | None


@dataclass(slots=True)
class Part:
    text: str
    linked: bool
    within: int
    named: Named | None


@dataclass(slots=True)
class Block:
    text: str
    containers: tuple[str, ...]  # paths of the elements that hold it, outermost first
    linked: int  # length of its text in links
    paragraph: bool  # whether a block of running text holds it


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(text)}


def _around(named: Named | None) -> Iterator[Named]:
    while named:
        yield named
        named = named.outer


def _open(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    classes = attributes.get("class", "")
    label = ".".join([tag, *sorted({re.sub(r"[\d/]+", "", c) for c in classes.split()} - {""})])
    path = f"{parent.path}/{label}"
    if tag in ("body", "html"):
        return Element(tag, path, False, parent.within, parent.named)
    hidden = "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")) is not None
    beside = parent.beside or hidden or tag in NOT_ARTICLE or tag in PAGE_HEAD and not parent.within
    name = " ".join((classes, attributes.get("id", ""), attributes.get("role", "")))
    named_parts = [{w.lower() for w in NAME_PARTS.findall(n)} for n in name.split()]
    if parent.within == 2:
        named_parts = [parts for parts in named_parts if parts <= BESIDE | NEUTRAL]
    words = set().union(*named_parts) & (BESIDE if parent.within else BESIDE | PAGE_HEAD)
    if tag == "form":  # some pages lie in a form as a whole
        words.add(tag)
    named = Named(frozenset(words), path, parent.named) if words else parent.named
    within = {"article": 2, "main": 1}.get(tag, 0)
    # Comments are often marked up as articles of their own.
    if within <= parent.within or beside or any(n.words & COMMENTS for n in _around(named)):
        within = parent.within
    return Element(tag, path, beside, within, named)


def _judge(parts: list[Part], agreed: str | None) -> None:
    """Keep the named elements that hold most of the running text, alone or with others of that name.

    Also those around the agreed path. The text that counts is that of article elements, else of main, unless
    it is a small part of the page.
    """
    running = [(part, len(part.text.strip())) for part in parts if not part.linked]
    total = sum(n for _, n in running)
    for least in (2, 1, 0):
        counted = [(part, n) for part, n in running if part.within >= least]
        whole = sum(n for _, n in counted)
        if whole and 5 * whole >= total:
            break

    def most(held: int, words: frozenset[str]) -> bool:
        return held > (NEARLY_ALL if words & COMMENTS else 0.5) * whole

    for part, n in counted:
        for named in _around(part.named):
            named.held += n
    every = {id(named): named for part in parts for named in _around(part.named)}.values()
    for named in every:
        named.kept |= most(named.held, named.words) or f"{agreed}/".startswith(f"{named.path}/")
    alike: dict[frozenset[str], int] = {}
    for part, n in counted:
        for words in {named.words for named in _around(part.named) if not named.kept}:
            alike[words] = alike.get(words, 0) + n
    for named in every:
        named.kept |= most(alike.get(named.words, 0), named.words)


def blocks(page: str, agreed: str | None = None) -> list[Block]:
    """The blocks of text of a page in order, without those beside the article.

    Elements around the ``agreed`` path are never taken as beside it for their names.
    """
    root = Element("", "", False, 0, None)
    stack: list[Element] = [root]
    parts: list[Part] = []
    found: list[tuple[list[Part], tuple[str, ...], bool]] = []
    has_article = False

    def flush() -> None:
        nonlocal parts
        if parts:
            holders = tuple(e.path for e in stack[1:] if e.tag in BLOCKS and e.tag not in TEXT_BLOCKS)
            inner = next((e.tag for e in reversed(stack) if e.tag in BLOCKS), "")
            found.append((parts, holders, inner in TEXT_BLOCKS))
            parts = []

    def add(text: str) -> None:
        top = stack[-1]
        if text and not top.beside:
            parts.append(Part(text, any(e.tag == "a" for e in stack), top.within, top.named))

    def close(tags: tuple[str, ...]) -> None:
        """End the nearest open element of these kinds, if nothing that holds blocks lies between."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                flush()
                del stack[i:]
                return
            if stack[i].tag in BLOCKS and stack[i].tag not in TEXT_BLOCKS:
                return

    at = 0
    while match := MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if match[1] or match[4]:
            if tag in BLOCKS:
                flush()
            if any(e.tag == tag for e in stack):
                while stack.pop().tag != tag:
                    pass
        elif tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                add(" ")
        else:
            if tag in ENDS_P:
                close(("p",))
            if tag in ENDS_OWN_KIND:
                close(ENDS_OWN_KIND[tag])
            if tag in BLOCKS:
                flush()
            elif tag in ("td", "th"):
                add(" ")
            element = _open(tag, _attributes(match[3] or match[6] or ""), stack[-1])
            # What is around main or the first article is not beside it. Later articles may be related ones.
            if element.within > stack[-1].within and (tag == "main" or not has_article):
                has_article |= tag == "article"
                for named in _around(element.named):
                    named.kept = True
            stack.append(element)
    add(page[at:])
    flush()
    _judge([part for own, *_ in found for part in own], agreed)
    result = []
    for own, holders, paragraph in found:
        own = [part for part in own if all(named.kept for named in _around(part.named))]
        if text := " ".join(html.unescape("".join(part.text for part in own)).split()):
            result.append(Block(text, holders, sum(len(part.text) for part in own if part.linked), paragraph))
    return result


def _tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def article_container(found: list[Block]) -> str | None:
    """Path of the outermost container that belongs to a page's article; None without running text.

    The search starts at the innermost container with nearly all of the text, or of the text in
    article and main elements if that is most of it, and likewise of paragraphs. From there it goes
    out to the article element, else to main, else to the outermost container with running text of
    its own. So headings, introductions and short sections beside a long one stay in. Text in links
    counts against a container.
    """
    weights = [max(len(block.text) - 3 * block.linked, 0) for block in found]
    marked = [any(_tag(c) in ("article", "main") for c in block.containers) for block in found]
    for wanted in (marked, [block.paragraph for block in found]):
        chosen = [weight * yes for weight, yes in zip(weights, wanted)]
        if 2 * sum(chosen) > sum(weights):
            weights = chosen
    held: dict[str, int] = {}
    direct, around = set(), {}
    for block, weight in zip(found, weights):
        if weight and block.containers:
            direct.add(block.containers[-1])
            for i, path in enumerate(dict.fromkeys(block.containers)):
                held[path] = held.get(path, 0) + weight
                around.setdefault(path, block.containers[: i + 1])
    if not held:
        return None
    most = [path for path, weight in held.items() if weight >= NEARLY_ALL * sum(weights)]
    if not most:
        return min(held, key=lambda path: (-held[path], path))
    chain = around[max(most, key=lambda path: (len(around[path]), path))]
    for tag in ("article", "main"):
        for path in reversed(chain):
            if _tag(path) == tag:
                return path
    return next((path for path in chain if path in direct), chain[-1])


def main_text(page: str, agreed: str | None) -> str:
    """The text of a page at the agreed path, or in its own container if it has no such element."""
    found = blocks(page, agreed)
    chosen = [b.text for b in found if agreed in b.containers]
    if not chosen:
        own = article_container(found)
        chosen = [b.text for b in found if own is None or own in b.containers]
    return "\n\n".join(chosen)


VOTES = T.StructType(
    [
        T.StructField("host", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("votes", T.LongType()),
    ]
)
TEXT = T.StructType([T.StructField("text", T.StringType())])


def _votes(pages: DataFrame) -> DataFrame:
    schema = to_arrow_schema(VOTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Added up within the batch: a host with many pages sends a few rows.
            total: dict[tuple[str, str], int] = {}
            for part in slices(batch, "html"):
                for name, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist()):
                    if path := article_container(blocks(page)):
                        total[name, path] = total.get((name, path), 0) + 1
            rows = [[k[0] for k in total], [k[1] for k in total], list(total.values())]
            yield pa.RecordBatch.from_arrays([pa.array(r, f.type) for r, f in zip(rows, schema)], schema=schema)

    return pages.where("host != '' and html is not null").mapInArrow(run, VOTES)


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` with the column text, the main text of each row's html.

    Blocks are joined by an empty line; white space within a block is one space. Null and empty pages, and
    pages without text, have an empty text. Pages without a host in their url use their own container.
    """
    named = pages.withColumn("_host", host(F.col("url")))
    agreed = keep(
        _votes(named.select(F.col("_host").alias("host"), "html"))
        .groupBy("host", "path")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(F.col("host").alias("_host"))
        .agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("_agreed")),
        "agreed_paths",
    )
    # One column holds both inputs of the extraction: the agreed path and the page.
    joined = named.join(agreed, "_host", "left").withColumn(
        "_page", F.concat(F.coalesce("_agreed", F.lit("")), F.lit("\0"), F.coalesce("html", F.lit("")))
    )

    def texts(column: pa.Array) -> list[pa.Array]:
        split = (value.split("\0", 1) for value in column.to_pylist())
        return [pa.array([main_text(page, path or None) for path, page in split], pa.string())]

    own = [c for c in pages.columns if c not in ("html", "text")]
    return add_columns(joined.select(*own, "_page"), "_page", TEXT, texts).drop("_page")
