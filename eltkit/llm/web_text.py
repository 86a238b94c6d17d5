"""Main text of web pages by two passes of block rules.

The first pass judges each block of text by its place in the page, its length and the density of links and
stop words in it. The second lets short blocks, which say little by themselves, follow their nearest
decided neighbours.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eltkit.session import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|title|iframe|noscript|svg|annotation(?:-xml)?|select|object)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.IGNORECASE | re.DOTALL)
# Elements that run on within a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr"
    # Formulas
    " math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup"
    " msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BOILERPLATE_TAGS = frozenset("head nav footer aside form menu dialog button fieldset".split())
# A start tag ends these open elements, unless one of the others lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"})}
# An open paragraph ends at any other block, but for blocks inside these.
HOLDS_BLOCKS = frozenset("button caption object table td th".split())
# Names that elements beside the article have as a whole, alone or with a word that tells their place or form.
BOILERPLATE_NAMES = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|sticky|post|entry|article|user|cookie|social|mobile|google)[_-])?"
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor(?:s|ed)?|promos?|promotions?|banners?|cookies?|consent|notices?|alerts?|popup"
    r"|modal|side-?bar|menu|nav|navbar|navigation|bread-?crumbs?|foot(?:er)?|masthead|site-?header|comments?|commentlist|disqus|respond"
    r"|repl(?:y|ies)|shar(?:e|ing)|social|related|newsletter|subscri(?:be|ption)|login|signup|search|pagination|pager|toolbar|widgets?)"
    r"(?:[_-](?:area|banner|bar|box|buttons?|container|form|icons?|inner|items?|links?|list|menu|message|notice|panel|posts|articles|stories"
    r"|section|slot|thread|unit|widget|wrap|wrapper|[0-9]+))*", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
STOP_WORDS = frozenset((
    # English
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the their they this to"
    " was we were which with you"
    # French
    " au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour qui que se son sur"
    " un une vous"
    # German
    " aber als am auch auf aus bei bin das dem den der des die ein eine er es für hat ich ist im mit nicht sich sie sind und von"
    " war wie wir zu zum zur"
    # Spanish
    " al como con del el era esta este ha las lo los más muy no o para pero por se si sin su sus una y").split())
WORD = re.compile(r"[^\W\d_]+")

LONG_CHARS = 70
MOST_LINKS = 0.4
LEAST_STOP_WORDS = 0.1


@dataclass
class Block:
    """A stretch of text without a block element's edge in it."""

    article: bool
    boilerplate: bool
    paragraph: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


@dataclass
class Element:
    """An open element, and the place of the paragraph that a block inside it would end."""

    tag: str
    article: bool = False
    boilerplate: bool = False
    paragraph: int | None = None


def is_named_boilerplate(attributes: str) -> bool:
    """Whether a class, id or role names a part of the page beside the article."""
    return any(BOILERPLATE_NAMES.fullmatch(name) for x in NAMES.findall(attributes) for name in (x[0] or x[1] or x[2]).split())


def blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in page order. End tags that HTML lets authors omit are filled in."""
    found, stack, held, start, links = [Block(False, False)], [Element("")], Counter(), 0, 0

    def add(text: str) -> None:
        found[-1].parts.append(text)
        found[-1].linked += len(text) if links else 0

    def close(at: int) -> None:
        held.subtract(x.tag for x in stack[at:])
        del stack[at:]

    def innermost(tags: set[str], limits: set[str] = frozenset()) -> int | None:
        if any(held[x] > 0 for x in tags):
            at = next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in tags or stack[i].tag in limits or not i)
            return at if stack[at].tag in tags else None

    for m in TOKEN.finditer(page):
        if m.start() > start:
            add(page[start:m.start()])
        start = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if tag == "a":
            links = 0 if closing else 1
        if tag == "br":
            add(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        ended = innermost({tag}) if closing else innermost(*ENDS[tag]) if tag in ENDS else stack[-1].paragraph
        if ended is not None:
            close(ended)
        if not closing and tag not in VOID:
            outer = stack[-1]
            named = tag not in ("html", "body", "article", "main") and m[4] and is_named_boilerplate(m[4])
            stack.append(Element(
                tag, outer.article or tag in ("article", "main"),
                tag != "main" and (outer.boilerplate or tag in BOILERPLATE_TAGS or tag == "header" and not outer.article or bool(named)),
                len(stack) if tag == "p" else None if tag in HOLDS_BLOCKS else outer.paragraph))
            held[tag] += 1
        links = 0
        found.append(Block(stack[-1].article, stack[-1].boilerplate, stack[-1].tag == "p"))
    if start < len(page):
        add(page[start:])
    for block in found:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return [x for x in found if x.text]


def decide(block: Block) -> bool | None:
    """Whether a block is main text; None if it is too short or too plain to tell."""
    # Links make a menu, but not of a paragraph in the article.
    if block.boilerplate or block.linked > MOST_LINKS * sum(map(len, block.parts)) and not (block.article and block.paragraph):
        return False
    if len(block.text) < LONG_CHARS:
        return None
    if block.article:
        return True
    words = WORD.findall(block.text.lower())
    return True if sum(x in STOP_WORDS for x in words) >= LEAST_STOP_WORDS * max(len(words), 1) else None


def main_text(page: str) -> str:
    """The main text of a page, its blocks parted by an empty line.

    Undecided blocks follow the nearest decided one on the same side of the article's edge, the earlier one
    of two as near; without any they count as main text.
    """
    parts = blocks(page)
    labels = [decide(x) for x in parts]
    near: list[list[tuple[int, bool]]] = [[] for _ in parts]
    for order in (range(len(parts)), reversed(range(len(parts)))):
        last: dict[bool, int] = {}
        for i in order:
            if labels[i] is None:
                if parts[i].article in last:
                    j = last[parts[i].article]
                    near[i].append((abs(i - j), labels[j]))
            elif not parts[i].boilerplate:
                last[parts[i].article] = i
    kept = [min(near[i], key=lambda x: x[0], default=(0, True))[1] if x is None else x for i, x in enumerate(labels)]
    return "\n\n".join(x.text for x, good in zip(parts, kept) if good)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page from its whole ``html``. A page without html or main
    text has an empty text; repeated pages stay."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).mapInArrow(
        read, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return extract(read_table(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
