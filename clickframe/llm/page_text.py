"""Main text of web pages by block rules in two passes.

The first pass decides blocks by their share of linked text, their length and their density of stop words; the second
gives the short blocks that stayed open the label of the nearest decided blocks. Where a block stands is part of its
evidence: an article tag speaks for it and takes the place of stop words, names of elements such as "sidebar" speak
against it. Pages in languages without listed stop words, and pages of short blocks only, are judged by length and links.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it its not of on or she that the their they this to was were
which will with you
aber als am auch auf aus bei das dem den der des die durch ein eine einen einer er es für haben hat ich im ist mit
nach nicht noch oder sich sie sind über um und vom von war wie wir zu zum zur
au aux avec ce ces cette dans de des du elle en est et il la le les leur mais ne nous ont ou par pas plus pour qui que
sa se ses son sont sur un une vous
al como con de del el ella en era es esta este la las lo los más no para pero por que se sin son su sus un una y ya
""".split())
# Elements that start a block of their own.
BLOCKS = frozenset("""
address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2
h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul
""".split())
# Elements whose content is never part of the main text.
BESIDE = frozenset("aside dialog fieldset footer form head menu nav".split())
# Elements that end where the next block starts, closed or not.
_LOOSE = frozenset("p li dt dd td th tr hr".split())
_OWN = frozenset("h1 h2 h3 h4 h5 h6 p".split())
_VALUES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Whole names of elements beside the article, with what is often put before or after them.
_BEFORE = r"(?<!\S)(?:(?:article|blog|entry|left|main|page|post|right|site|story|top|wp)[-_]+)*"
_AFTER = r"""(?:[-_]+(?:area|articles?|banner|bar|block|body|bottom|box|buttons?|column|container|content|form|inner|items?|left|
    links|list|menu|news|posts?|right|section|slot|stories|text|top|unit|wrap|wrapper|\d+))*(?!\S)"""
_NAMES = re.compile(rf"""{_BEFORE}(?:banner|breadcrumbs?|complementary|contentinfo|consent|cookies?|footer|masthead|menu|modal|
    nav\w*|newsletter|notice|pagination|popup|recommended|related|search|share|sharing|sidebar|signup|social|subscribe|
    toolbar|widget){_AFTER}""", re.I | re.X)
# The same for what others than the author wrote.
_OTHERS = re.compile(rf"{_BEFORE}(?:ads?|advert\w*|comments?|disqus|promo\w*|replies|respond|sponsor\w*){_AFTER}", re.I | re.X)
# Names of articles that only point to a story.
_TEASERS = re.compile(rf"{_BEFORE}(?:card|preview|teaser){_AFTER}", re.I | re.X)
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)
    |<(script|style|title|noscript|template|textarea|iframe|svg|select|button|object)\b(?:[^>"']|"[^"]*"|'[^']*')*+>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
    |</?[a-z!?][^>]*>""", re.I | re.S | re.X)
_SHORT, _LONG, _LINKED, _DENSE, _SPARSE, _BRIEF = 70, 200, 0.5, 0.3, 0.1, 20
_WIDE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


@dataclass(eq=False)
class Mark:
    """An element whose name hints at text beside the article; ``others``: at text by others than the author."""

    tag: str
    others: bool
    article: int
    depth: int = 1


@dataclass
class Block:
    """A block's text, its element, the characters of it that are linked, and where it stands.

    ``article`` numbers the outermost article around it, 0 if there is none; ``marks`` are the named elements around it;
    a ``hinted`` block needs more than others to count as main text. ``main`` tells whether it is in the main element.
    """

    text: str
    tag: str
    linked: int
    article: int
    beside: bool
    marks: tuple[Mark, ...] = ()
    hinted: bool = False
    main: bool = False

    @property
    def size(self) -> int:
        """Its length in letters; a character of a script without spaces says as much as three letters."""
        return len(self.text) + (0 if self.text.isascii() else 2 * len(_WIDE.findall(self.text)))

    @property
    def density(self) -> float:
        words = self.text.lower().split()
        return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)


def _plain(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def split_blocks(page: str) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space turned into single spaces."""
    blocks, parts, linked = [], [], []
    link, inside, main, skipped, depth, at = False, 0, 0, "", 0, 0
    tag, marks, articles = "", (), [()]

    def close() -> None:
        nonlocal parts, linked
        text = _plain(parts)
        if text:
            blocks.append(Block(text, tag, len(_plain(linked)), len(articles) - 1 if inside else 0, bool(skipped), marks, main=main > 0))
        parts, linked = [], []

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            if link:
                linked.append(parts[-1])
        at = token.end()
        name, closing = (token[3] or "").lower(), token[2] == "/"
        if not name:
            continue
        if name == "br":
            parts.append(" ")
        elif name == "a":
            link = not closing
        elif name in BLOCKS:
            close()
            link, tag = False, "" if closing else name
            if skipped:
                depth += (name == skipped) * (-1 if closing else 1)
                skipped = skipped if depth else ""
                continue
            if marks:
                for mark in marks:
                    mark.depth += (name == mark.tag) * (-1 if closing else 1)
                marks = tuple(mark for mark in marks if mark.depth and mark.tag not in _LOOSE)
            if not closing and (name in BESIDE or name == "header" and not inside):
                skipped, depth = name, 1
            elif not closing and name not in ("body", "html", "main") and not (inside and name in _OWN):
                names = " ".join("".join(value) for value in _VALUES.findall(token[4]))
                others = bool(_OTHERS.search(names))
                if others or name not in _OWN and (_TEASERS if name == "article" else _NAMES).search(names):
                    marks += (Mark(name, others, len(articles) - 1 if inside else 0),)
            if name == "main":
                main = max(0, main + (-1 if closing else 1))
            if name == "article":
                if not inside and not closing:
                    articles.append(marks)
                inside = max(0, inside + (-1 if closing else 1))
    parts.append(page[at:])
    close()
    if len(articles) == 1 and any(block.main for block in blocks):
        articles.append(())
        for block in blocks:
            block.article = int(block.main)
            for mark in block.marks:
                mark.article |= block.article
    _weigh_marks(blocks, articles)
    return blocks


def _weigh_marks(blocks: list[Block], articles: list[tuple[Mark, ...]]) -> None:
    """Set ``beside`` and ``hinted`` by the names around each block, leaving out names of elements that hold the page's main part.

    That is the longest article, where each name around it counts against it. Within an article, and on pages without
    one, it is an element that leaves next to nothing. Inside an article any other name puts a block beside it; outside, names
    of text by others do so, and the rest are a hint.
    """
    marks = {mark for block in blocks for mark in block.marks}
    if not marks:
        return
    sizes, held = [0] * len(articles), dict.fromkeys(marks, 0)
    for block in blocks:
        if not block.beside:
            sizes[block.article] += len(block.text)
            for mark in block.marks:
                held[mark] += len(block.text)
    longest = max(range(1, len(articles)), key=lambda k: sizes[k] / 4 ** len(articles[k]), default=0)
    void = set(articles[longest])
    for mark in marks:
        if mark.article or len(articles) == 1:
            void |= {mark} if sizes[mark.article] - held[mark] < min(_LONG, held[mark]) else set()
    for block in blocks:
        left = [mark for mark in block.marks if mark not in void]
        block.hinted = bool(left) and not block.article
        block.beside |= any(mark.others or block.article for mark in left)


def main_text(page: str) -> str:
    """The main text's blocks joined by two line feeds; empty if there are none."""
    blocks = split_blocks(page)
    free = [block for block in blocks if not block.beside and block.linked <= _LINKED * len(block.text)]
    length = sum(len(block.text) for block in free)
    listed = sum(len(block.text) * block.density for block in free) >= _SPARSE * length / 2
    sizes = Counter()
    for block in blocks:
        if block.article and not block.beside:
            sizes[block.article] += len(block.text)
    around = [block for block in blocks if not block.article]
    labels = _label(around, listed, set())
    story = sum(len(block.text) for block, label in zip(around, labels, strict=True) if label)
    if sizes and (story <= max(_LONG, sizes.total()) or max(sizes.values()) >= _LONG):
        around, labels = blocks, _label(blocks, listed, _own_articles(blocks, sizes))
    return "\n\n".join(block.text for block, label in zip(around, labels, strict=True) if label)


def _own_articles(blocks: list[Block], sizes: Counter) -> set[int]:
    """The longest article and all others that aren't mostly links or short texts with links, as teasers are."""
    links = Counter()
    for block in blocks:
        if block.article and not block.beside:
            links[block.article] += block.linked
    longest = max(sizes.values())
    own = {k for k, size in sizes.items() if links[k] <= _LINKED * size and (not links[k] or 4 * size >= longest)}
    return own or set(sizes)


def _label(blocks: list[Block], listed: bool, articles: set[int]) -> list[bool]:
    """Whether each block is main text, by both passes; ``articles`` are those that hold the story, if there are any.

    An article's label spreads to short blocks around it only within the main element. If no block is long enough for
    the first pass, any text of some words that isn't linked counts.
    """
    labels = [_decide(block, listed, articles) for block in blocks]
    if not any(labels) and not articles:
        labels = [_decide(block, False, articles, _BRIEF) for block in blocks]
    decided = [i for i, label in enumerate(labels) if label is not None and not blocks[i].beside]
    final = []
    for i, label in enumerate(labels):
        if label is None and blocks[i].article in articles:
            label = True
        elif label is None:
            k = bisect(decided, i)
            near = decided[max(k - 1, 0):k + 1]
            near = [k for k in near if abs(k - i) == min(abs(k - i) for k in near)]
            label = any(labels[k] and (blocks[i].main or not blocks[k].article) for k in near)
        final.append(label)
    return final


def _decide(block: Block, listed: bool, articles: set[int], short: int = _SHORT) -> bool | None:
    """True for main text, False for anything else, None for what the neighbours decide.

    ``listed`` tells whether the page's language has stop words here.
    """
    if block.beside or block.article and block.article not in articles:
        return False
    if block.article:
        return True if block.size >= short and block.linked <= _LINKED * len(block.text) else None
    if block.linked > _LINKED * len(block.text):
        return False
    density = block.density if listed else _DENSE
    if block.size >= _LONG and density >= _DENSE:
        return True
    if block.hinted:
        return False
    if block.size < short:
        return None
    if density < _SPARSE:
        return False
    return True if not articles and (density >= _DENSE or block.size >= _LONG) else None


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; a null page has no text."""
    def apply(batches):
        for batch in batches:
            texts = [main_text(page or "") for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        apply, f"page_id {kind}, url string, text string, n_chars long")
