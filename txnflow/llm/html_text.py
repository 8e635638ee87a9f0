"""Main text of web pages by tag-path ratios.

Every text block belongs to a path of tags from the root to the block. Text
length and punctuation are summed for each path of the page, smoothed over
the blocks around and fused into one score. An article or main element raises
the score of what it holds, a class name that speaks of boilerplate lowers it.
Paths with a low score are boilerplate, as are parts that HTML declares to be.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text, whatever stands in them.
OUTSIDE = set("nav footer aside form script style noscript template iframe object svg canvas button select textarea dialog menu head title audio video map".split())
# Words in a class, id or role that speak against a part of the page.
DECLARED = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer login masthead menu "
    "modal nav navbar navigation newsletter notice notices pager pagination popup promo related replies search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget respond disqus complementary contentinfo".split()
)
# Those of parts that hold much text or article elements of their own; they weigh twice.
SEPARATE = set("comment comments disqus promo related replies respond sponsored".split())
# An open element that a new one of the given kind ends, up to the container.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr"}), "th": ({"td", "th"}, {"tr"}), "option": ({"option"}, {"select"})}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
CLASSES = re.compile(r"""\b(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
MARKS = re.compile(r"[.,;:!?…。、，！？]")
# Blocks of a path count from this share of the best path's score on.
THRESHOLD = 0.2
# What an article or main element and a declared word make of a score.
RAISED, LOWERED = 2.0, 0.01
# Text in declared parts alone is a page's article from this score on: a few sentences.
LEAST_DECLARED = 1000
# Elements that are open at once. Deeper ones take the place of the innermost,
# as browsers do it, so that pages with many unclosed elements stay cheap.
MOST_OPEN = 100
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements around the whole page, and those that set parts of it apart.
WIDE, APART = {"html", "body", "main"}, {"div", "section"}


@dataclass
class Block:
    path: tuple[str, ...]
    elements: tuple[int, ...]  # the path's elements by number
    article: int  # the innermost article element, or 0
    words: frozenset[str]  # declared words of the elements around
    parts: list[tuple[str, bool, frozenset[str]]] = field(default_factory=list)  # text, linked, declared words of inline elements
    text: str = ""
    linked: int = 0


@dataclass
class Element:
    tag: str
    number: int
    dropped: bool
    words: frozenset[str]


def _dropped(tag: str, attributes: str, opened: list[Element]) -> bool:
    """Whether HTML declares the element to be no part of the article."""
    if tag in OUTSIDE or (tag == "header" and not any(e.tag in ("article", "main") for e in opened)):
        return True
    return tag not in ("html", "body", "article", "main") and bool(HIDDEN.search(attributes))


def _words(tag: str, attributes: str, opened: list[Element]) -> frozenset[str]:
    """The declared words in the element's class, id and role. Inside an article,
    ids are anchors that repeat a heading's own words, and headings belong to
    the text, whatever they are called."""
    if tag in ("html", "body", "article", "main") or not attributes:
        return frozenset()
    within = any(e.tag == "article" for e in opened)
    if within and tag in HEADINGS:
        return frozenset()
    return frozenset(w for m in (CLASSES if within else NAMES).findall(attributes) for w in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(m)).lower()) if w in DECLARED)


def text_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, without what HTML declares to be none."""
    blocks: list[Block] = []
    opened: list[Element] = []
    current: Block | None = None
    at = count = 0
    links = framed = False

    def add(text: str) -> None:
        nonlocal current
        if not text or (opened and opened[-1].dropped):
            return
        if current is None:
            around = [e for e in opened if e.tag not in INLINE]
            article = max((e.number for e in around if e.tag == "article"), default=0)
            current = Block(tuple(e.tag for e in around), tuple(e.number for e in around), article, frozenset().union(*(e.words for e in around)))
            blocks.append(current)
        current.parts.append((text, links, frozenset().union(*(e.words for e in opened if e.tag in INLINE))))

    for token in TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            current = None
        if token[2]:
            if tag in (names := [e.tag for e in opened]):
                # An inline end tag doesn't reach out of its block.
                k = len(names) - 1 - names[::-1].index(tag)
                if tag not in INLINE or all(t in INLINE for t in names[k:]):
                    del opened[k:]
        elif tag == "br":
            add(" ")
        elif tag not in VOID:
            ended, container = CLOSES.get(tag, (set() if tag in INLINE else {"p"}, {"article", "body", "div", "section", "td", "li", "blockquote"}))
            for k in range(len(opened) - 1, -1, -1):
                if opened[k].tag in ended:
                    del opened[k:]
                    break
                if opened[k].tag in container:
                    break
            count += 1
            dropped = bool(opened and opened[-1].dropped) or _dropped(tag, token[4], opened)
            if tag in ("article", "main") and not framed and not dropped:
                # What holds the page's first article is its frame, whatever its name.
                framed = True
                for e in opened:
                    e.words &= SEPARATE
            words = _words(tag, token[4], opened)
            del opened[MOST_OPEN - 1 :]
            opened.append(Element(tag, count, dropped, words))
        links = any(e.tag == "a" for e in opened[-4:])
    add(page[at:])
    for block in blocks:
        # A declared inline element goes from a text around it, but not if it holds all of it.
        if any(not words and text.strip() for text, _, words in block.parts):
            block.parts = [part for part in block.parts if not part[2]]
        block.words = block.words.union(*(words for _, _, words in block.parts))
        block.linked = sum(len(text) for text, linked, _ in block.parts if linked)
        block.text = " ".join(html.unescape("".join(text for text, _, _ in block.parts)).split())
    return [b for b in blocks if b.text]


def _scores(blocks: list[Block], layout: frozenset[str] = frozenset()) -> dict[tuple, float]:
    """Fused score of every path, apart by declared words. Those in ``layout`` count for nothing."""
    ratio: dict[tuple, float] = {}
    for b in blocks:
        own = max(0, len(b.text) - b.linked) * (RAISED if "article" in b.path or "main" in b.path else 1)
        if words := b.words - layout:
            own *= LOWERED ** (2 if words & SEPARATE else 1)
        ratio[b.path, b.words] = ratio.get((b.path, b.words), 0.0) + own * (1 + len(MARKS.findall(b.text)))
    near = [ratio[b.path, b.words] for b in blocks]
    smooth: dict[tuple, float] = {}
    for k, b in enumerate(blocks):
        # A declared part gains nothing from the text beside it.
        around = [near[j] for j in range(max(0, k - 1), min(len(blocks), k + 2)) if blocks[j].words == b.words]
        smooth[b.path, b.words] = max(smooth.get((b.path, b.words), 0.0), sum(around) / len(around))
    return {p: (ratio[p] * smooth[p]) ** 0.5 for p in ratio}


def _belongs(b: Block, chosen: set[int], articles: set[int]) -> bool:
    """Whether a block shares an article, or an element with text of its own, with chosen blocks."""
    if b.article in articles - {0}:
        return True
    for k in range(len(b.path) - 2, -1, -1):
        if b.elements[k] in chosen:
            return b.path[k] not in WIDE or not APART & set(b.path[k + 1 :])
    return False


def main_text(page: str | None) -> str:
    """The page's article, its blocks in page order on a line each."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    # Words around the best path are names of the layout; others speak against their blocks.
    first_scores = _scores(blocks)
    best = max(first_scores, key=first_scores.__getitem__)
    layout = best[1]
    score = _scores(blocks, layout) if layout else first_scores
    if layout and not {"article", "main"} & set(best[0]) and score[best] < LEAST_DECLARED:
        return ""
    limit = THRESHOLD * max(score.values())
    chosen = [score[b.path, b.words] >= limit or (b.path[-1:] == ("h1",) and "main" in b.path and b.words <= layout) for b in blocks]
    articles = {b.article for b, c in zip(blocks, chosen) if c}
    # A heading, list or table shares its surroundings with the text that it belongs to.
    parents = {b.elements[-2] for b, c in zip(blocks, chosen) if c and len(b.elements) > 1}
    first, last = chosen.index(True), len(chosen) - 1 - chosen[::-1].index(True)
    kept = []
    for k, b in enumerate(blocks):
        # Links that stand alone are menus outside an article, and sources inside.
        own = (b.article or b.linked < len(b.text) / 2) and b.words <= layout and b.article in articles
        if chosen[k] or (own and (first < k < last or _belongs(b, parents, articles))):
            kept.append(b.text)
    return "\n".join(kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page) for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars).

    ``pages`` has page_id, url and html. Menus, headers, footers, sidebars,
    notices, adverts, forms, scripts, styles and reader comments go; character
    references are decoded, white space within a block becomes one space, and
    blocks are joined by a line feed. Null, empty and text-free pages give an
    empty text. Each input row gives one row.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    return pages.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
