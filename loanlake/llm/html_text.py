"""Extract the main text of web pages with two-pass block classification.

Based on Pomikálek's thesis (Masaryk University, 2011).

A page is split into blocks at block-level tags. The first pass classifies each block independently by its length,
stop word density and link density. The second pass labels undecided blocks, such as headings and one-line
paragraphs, from their nearest classified neighbours.

Semantic markup is used where available. Menus, adverts and similar regions are boilerplate regardless of their text,
and article boundaries count as good neighbours for the blocks inside the article.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from enum import Enum
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanlake.llm.corpus import limit_arrow_batch_size, valid_utf8_or_empty
from loanlake.llm.stop_words import STOP_WORDS

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript script select style svg template textarea title video".split()
)

# Open elements that each start tag implicitly closes, as their end tags are optional. Any block tag closes a paragraph.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# A region is marked as boilerplate by its tag, or by a keyword in its class, id or role.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe""".split()
)

# An article inside one of these regions is a user comment or a teaser, never the main content.
ASIDE_MARKERS = frozenset(
    "aside comment comments complementary footer related replies sponsored".split()
)

# As in a browser, an unclosed comment or tag extends to the end of the page. Input is never rescanned, so parsing
# takes linear time; the standard library's parser can take minutes on a single page of unclosed tags.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*)(?P<attributes>(?:[^=>]+|=\s*(?:"[^"]*"|'[^']*')?)*+)>?
    | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*(?:=\s*("[^"]*"|'[^']*'|\S*))?""", re.ASCII)
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/\Z""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}

Label = Enum("Label", "GOOD NEAR_GOOD UNDECIDED BAD")


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.12
    many_stop_words: float = 0.2
    max_link_density: float = 0.2
    max_link_density_in_article: float = 0.8
    stop_words: frozenset[str] = STOP_WORDS


class Block(NamedTuple):
    text: str
    link_density: float
    is_heading: bool
    furniture_depth: int
    in_article: bool


def extract_page_texts(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    Null, empty and boilerplate-only pages produce empty text. Malformed markup is parsed on a best-effort basis and
    never raises. Every input row produces one output row, including duplicates and rows with null ids.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            extracted = [
                extract_main_text(html.as_py(), thresholds) for html in batch["html"]
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(extracted, pa.string())
            )

    html_df = limit_arrow_batch_size(pages).select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        valid_utf8_or_empty("html"),
    )
    return html_df.toDF("page_id", "url", "html").mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )


def extract_main_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    blocks = _BlockParser().read(html)
    labels = [classify_context_free(block, thresholds) for block in blocks]
    if Label.GOOD not in labels:
        labels = [
            classify_context_free(block, thresholds)
            for block in _unwrap_article(blocks)
        ]
    if _article_has_main_content(blocks, labels):
        labels = [
            label if block.in_article else Label.BAD
            for block, label in zip(blocks, labels)
        ]
    paragraphs = []
    for in_article, group in groupby(
        zip(blocks, labels), lambda labelled: labelled[0].in_article
    ):
        group_blocks, group_labels = zip(*group)
        good_mask = classify_by_neighbours(
            group_labels, edge=Label.GOOD if in_article else Label.BAD
        )
        paragraphs += [
            block.text for block, is_good in zip(group_blocks, good_mask) if is_good
        ]
    return "\n".join(paragraphs)


def classify_context_free(block: Block, thresholds: BlockThresholds) -> Label:
    """Classify a block independently of its neighbours (first pass).

    Blocks inside an article are not rejected for low stop word density, since they may be tables or lists.
    """
    max_link_density = (
        thresholds.max_link_density_in_article
        if block.in_article
        else thresholds.max_link_density
    )
    if (
        block.furniture_depth
        or block.link_density > max_link_density
        or ("©" in block.text and not block.in_article)
    ):
        return Label.BAD
    if block.is_heading:
        return Label.NEAR_GOOD
    if len(block.text) < thresholds.short_length:
        return (
            Label.BAD
            if block.link_density and not block.in_article
            else Label.UNDECIDED
        )
    words = re.findall(r"\w+", block.text.lower())
    stop_word_density = sum(map(thresholds.stop_words.__contains__, words)) / max(
        len(words), 1
    )
    if (
        stop_word_density >= thresholds.many_stop_words
        and len(block.text) > thresholds.long_length
    ):
        return Label.GOOD
    if stop_word_density >= thresholds.few_stop_words:
        return Label.NEAR_GOOD
    return Label.UNDECIDED if block.in_article else Label.BAD


def classify_by_neighbours(labels: Sequence[Label], edge: Label) -> list[bool]:
    """Return whether each block is good given its neighbours (second pass).

    ``edge`` is the label assumed before the first block and after the last. An undecided block between two neighbours
    with the same label inherits it. Between a good and a bad neighbour, the good region extends to the furthest
    ``NEAR_GOOD`` block. If ``edge`` is ``GOOD``, bad blocks are treated as embedded boilerplate and all undecided
    blocks are good.
    """
    decided = [
        index for index, label in enumerate(labels) if label in (Label.GOOD, Label.BAD)
    ]
    good_mask = [label is Label.GOOD for label in (*labels, edge)]
    for before, after in zip([-1, *decided], [*decided, len(labels)]):
        undecided = range(before + 1, after)
        near_good = [index for index in undecided if labels[index] is Label.NEAR_GOOD]
        if edge is Label.GOOD or (good_mask[before] and good_mask[after]):
            promoted: Iterable[int] = undecided
        elif near_good and good_mask[before]:
            promoted = range(before + 1, near_good[-1] + 1)
        elif near_good and good_mask[after]:
            promoted = range(near_good[0], after)
        else:
            promoted = ()
        for index in promoted:
            good_mask[index] = True
    return good_mask[:-1]


def _unwrap_article(blocks: Sequence[Block]) -> list[Block]:
    """Subtract the boilerplate depth added by wrappers around the entire article, such as a page-wide form."""
    min_depth = min(
        (block.furniture_depth for block in blocks if block.in_article), default=0
    )
    return [
        block._replace(
            furniture_depth=block.furniture_depth - min_depth * block.in_article
        )
        for block in blocks
    ]


def _article_has_main_content(blocks: Sequence[Block], labels: Sequence[Label]) -> bool:
    """Return False if far more good text lies outside ``<article>`` elements, as when they only contain teasers."""
    labelled = list(zip(blocks, labels))
    chars_inside = sum(
        len(block.text)
        for block, label in labelled
        if block.in_article and label is not Label.BAD
    )
    chars_outside = sum(
        len(block.text)
        for block, label in labelled
        if not block.in_article and label is Label.GOOD
    )
    return 10 * chars_inside > chars_outside


class _Element(NamedTuple):
    """An open element and the context its text inherits from it and its ancestors."""

    tag: str = ""
    block_tag: str = ""
    unseen: bool = False
    in_link: bool = False
    furniture_depth: int = 0
    in_article: bool = False
    in_aside: bool = False

    def child(self, tag: str, attributes: dict[str, str]) -> "_Element":
        role = attributes.get("role", "")
        names = (
            f"{attributes.get('class', '')} {attributes.get('id', '')} {role}".split()
        )
        semantic_names = " ".join(
            name for name in names if not name.startswith(("has-", "no-", "with-"))
        )
        markers = (set(re.findall("[a-z]+", semantic_names)) & BOILERPLATE_KEYWORDS) | (
            {tag} & BOILERPLATE_TAGS
        )
        if self.in_article:
            markers.discard("header")
        is_main = "main" in (tag, role)
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = bool(markers) and not is_main and tag not in ("html", "body")
        in_aside = not is_main and (
            self.in_aside or (is_boilerplate and not markers.isdisjoint(ASIDE_MARKERS))
        )
        return _Element(
            tag,
            tag if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS else self.block_tag,
            self.unseen
            or is_hidden
            or tag in NON_TEXT_TAGS
            or (is_boilerplate and tag in ("a", "span")),
            self.in_link or (tag == "a" and "href" in attributes),
            0 if is_main else self.furniture_depth + is_boilerplate,
            self.in_article or is_main or (tag == "article" and not in_aside),
            in_aside,
        )


class _BlockParser:
    """Splits a page into blocks, implicitly closing elements whose end tags are optional."""

    def __init__(self):
        self._blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._after_break = False

    def read(self, html: str) -> list[Block]:
        # Python refuses to parse very long integers. Eight digits are enough to keep an invalid code point invalid.
        html = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", html.removeprefix("\ufeff"))
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self._end_tag(tag)
            elif tag:
                attributes = _ATTRIBUTE.findall(markup["attributes"].lower())
                self._start_tag(
                    tag, {name: value.strip("\"'") for name, value in attributes}
                )
                if _SELF_CLOSING.search(markup["attributes"]):
                    self._end_tag(tag)
                elif tag in _RAW_TEXT_ENDS:
                    pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._text(html[pos:])
        self._end_block()
        return self._blocks

    def _start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            while (
                current_tag := self._open[-1].block_tag
            ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._end_tag(current_tag)
            self._end_visible_block()
        if tag == "br" and not self._open[-1].unseen:
            if self._after_break:
                self._end_block()
            self._text(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._open.append(self._open[-1].child(tag, attributes))
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        if tag in BLOCK_TAGS:
            self._end_visible_block()

    def _text(self, escaped: str) -> None:
        if escaped and not self._open[-1].unseen:
            text = unescape(escaped)
            self._pieces.append((text, self._open[-1]))
            self._after_break &= text.isspace()

    def _end_visible_block(self) -> None:
        if not self._open[-1].unseen:
            self._end_block()

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        for region, group in groupby(
            fragments,
            lambda fragment: (fragment[1].furniture_depth, fragment[1].in_article),
        ):
            region_fragments = list(group)
            if text := " ".join("".join(data for data, _ in region_fragments).split()):
                link_chars = sum(
                    len(" ".join(data.split()))
                    for data, element in region_fragments
                    if element.in_link
                )
                is_heading = region_fragments[0][1].block_tag in HEADINGS
                self._blocks.append(
                    Block(text, link_chars / len(text), is_heading, *region)
                )
