"""Split HTML into text blocks and compute the features used to classify them."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    get,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from geoconflate.llm.batches import iter_texts
from geoconflate.llm.html_tokens import EndTag, StartTag, tokens

# HTML tag groups: block-level elements, void elements, elements whose content is skipped, and prose elements.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class/id/role keywords that indicate boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer label menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus foot footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share side sidebar social sponsor sponsored subscribe
    widget""".split()
)
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Keywords that only describe an element's layout or position.
LAYOUT_WORDS = frozenset(
    """area articles bar block bottom box buttons column container form left links list page panel posts primary right
    secondary section site slot stories thread top wrap wrapper""".split()
)

# Boilerplate certainty levels. A partial id match, such as `side-effects`, is weak: the id may just repeat a heading.
BY_PART_OF_ID, BY_NAME, BY_TAG = 1, 2, 3

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        "in_prose": pa.bool_(),
        "in_article": pa.bool_(),
        "beside_article": pa.bool_(),
        "furniture": pa.int32(),
    }
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words, so two characters count as one word.
_TWO_UNSPACED_LETTERS = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]{2}"
)


@dataclass(eq=False)
class _Furniture:
    """A boilerplate element, linked to its nearest boilerplate ancestor."""

    certainty: int
    outer: "_Furniture | None"


class _Element(NamedTuple):
    """An open element and the context its text inherits from it and its ancestors."""

    tag: str = ""
    hidden: bool = False
    embedded: bool = False
    linked: bool = False
    in_prose: bool = False
    in_title: bool = False
    article: int = 0
    furniture: _Furniture | None = None

    def child(self, tag: str, attributes: dict[str, str], is_block: bool) -> "_Element":
        """Create a child element that inherits this element's context."""
        article, boilerplate = (
            _classify_element(tag, attributes, self.article > 0)
            if is_block or tag == "label"
            else (0, 0)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        ancestor = None if tag == "main" else self.furniture
        return _Element(
            tag,
            hidden=self.hidden or is_hidden,
            embedded=self.embedded or tag in HIDDEN_TAGS,
            linked=self.linked or (tag == "a" and "href" in attributes),
            in_prose=self.in_prose or tag in PROSE_TAGS,
            in_title=self.in_title or tag == "h1",
            article=max(self.article, article),
            furniture=(
                _Furniture(max(boilerplate, _boilerplate_certainty(ancestor)), ancestor)
                if boilerplate
                else ancestor
            ),
        )


def _classify_element(
    tag: str, attributes: dict[str, str], in_article: bool
) -> tuple[int, int]:
    """Return an element's (article, boilerplate) certainty. A header is boilerplate only outside the article."""
    if tag in ARTICLE_TAGS or tag == "body":
        is_comment = "comment" in attributes.get("class", "").split()
        return BY_TAG * (tag != "body"), BY_NAME * is_comment
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        return 0, BY_TAG
    if tag == "form" or not attributes:
        return 0, BY_NAME * (tag == "form")
    name_words = _tokenize_attributes(attributes, "class", "role")
    id_words = _tokenize_attributes(attributes, "id")
    keywords = BOILERPLATE_WORDS if in_article else BOILERPLATE_WORDS | {"header"}
    if (
        name_words & keywords
        or id_words & keywords
        and id_words <= keywords | LAYOUT_WORDS | ARTICLE_WORDS
    ):
        return 0, BY_NAME
    return BY_NAME * bool(
        (name_words | id_words) & ARTICLE_WORDS
    ), BY_PART_OF_ID * bool(id_words & keywords)


def _tokenize_attributes(attributes: dict[str, str], *names: str) -> set[str]:
    attribute_text = " ".join(attributes.get(name, "") for name in names)
    return {
        word.lower()
        for word in _NAME_WORD.findall(_STATE_CLASS.sub("", attribute_text))
    }


def _boilerplate_certainty(element: _Furniture | None) -> int:
    return element.certainty if element else 0


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    place: _Element


def _count_non_link_words(blocks: list[_Block]) -> float:
    return sum(block.words * (1 - block.link_density) for block in blocks)


def _has_article(blocks: list[_Block], has_article_tag: bool) -> bool:
    """Check whether the article markup on non-boilerplate blocks covers the main content, not just a teaser or link."""
    inside, outside = (
        [block for block in blocks if bool(block.place.article) == flag]
        for flag in (True, False)
    )
    title_inside, title_outside = (
        any(block.place.in_title for block in group) for group in (inside, outside)
    )
    return (
        title_inside
        or has_article_tag
        and not title_outside
        or 3 * _count_non_link_words(inside) > _count_non_link_words(outside)
    )


def _find_layout_wrappers(
    blocks: list[_Block], has_article_tag: bool
) -> set[_Furniture]:
    """Find forms and boilerplate-named elements that actually wrap the main content, as is common in page layouts."""
    blocks_by_element: dict[_Furniture | None, list[_Block]] = {}
    for block in blocks:
        if (certainty := _boilerplate_certainty(block.place.furniture)) < BY_TAG:
            blocks_by_element.setdefault(
                block.place.furniture if certainty == BY_NAME else None, []
            ).append(block)
    content_blocks = blocks_by_element.pop(None, [])
    if _has_article(content_blocks, has_article_tag) or any(
        block.place.in_title for block in content_blocks
    ):
        return set()
    common_ancestors = (
        _boilerplate_ancestors(blocks[0].place.furniture)
        & _boilerplate_ancestors(blocks[-1].place.furniture)
        if blocks
        else set()
    )
    scores = {
        element: (
            any(block.place.in_title for block in group),
            _count_non_link_words(group),
        )
        for element, group in blocks_by_element.items()
        if element in common_ancestors
        or any(block.place.in_title or block.place.article for block in group)
    }
    best = max(scores, key=scores.get, default=None)
    return (
        _boilerplate_ancestors(best)
        if best and scores[best] > (False, _count_non_link_words(content_blocks))
        else set()
    )


def _boilerplate_ancestors(element: _Furniture | None) -> set[_Furniture]:
    ancestors = set()
    while element:
        ancestors.add(element)
        element = element.outer
    return ancestors


class _BlockExtractor:
    """Extracts the text blocks of one page. Treats `<br>` as whitespace and tolerates unmatched or missing end tags."""

    def __init__(self, html: str):
        self._blocks: list[_Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._has_article_tag = False
        self._parts, self._linked_characters = [], 0
        for token in tokens(html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")):
            match token:
                case StartTag(tag, attributes):
                    self._start(tag, attributes)
                case EndTag(tag):
                    self._end(tag)
                case text:
                    self._add(text)
        self._end_block()

    def blocks(self) -> list[tuple]:
        """Return a `_BLOCK_TYPE` tuple per block, using the whole page to decide which markup hints are reliable."""
        wrappers = _find_layout_wrappers(self._blocks, self._has_article_tag)
        certainties = [
            (
                0
                if element.furniture in wrappers
                else _boilerplate_certainty(element.furniture)
            )
            for *_, element in self._blocks
        ]
        content_blocks = [
            block
            for block, certainty in zip(self._blocks, certainties)
            if certainty < BY_NAME
        ]
        has_article = _has_article(content_blocks, self._has_article_tag)
        return [
            (
                *fields,
                element.in_prose,
                has_article and element.article > 0,
                has_article and not element.article,
                certainty,
            )
            for (*fields, element), certainty in zip(self._blocks, certainties)
        ]

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        # Ads and widgets also appear as <ins> tags and custom elements.
        is_widget = (tag == "ins" or "-" in tag) and _classify_element(
            tag, attributes, True
        )[1] == BY_NAME
        if (tag in BLOCK_TAGS or is_widget) and not self._open[-1].embedded:
            self._end_block()
            self._close("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag == "a":
            self._close(tag)
        if tag == "br":
            self._add(" ")
        elif tag not in VOID_TAGS:
            self._open.append(
                self._open[-1].child(tag, attributes, tag in BLOCK_TAGS or is_widget)
            )
            self._open_tags[tag] += 1
            self._has_article_tag |= tag in ARTICLE_TAGS and not (
                self._open[-1].furniture or self._open[-1].embedded
            )

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._add(" ")
        elif self._open[-1].embedded and self._open[-1].tag == tag:
            self._close(tag)
        elif tag in BLOCK_TAGS or self._ends_furniture(tag):
            self._end_block()
            self._close(tag)
        elif tag in HIDDEN_TAGS or tag == "a" or self._open[-1].tag not in BLOCK_TAGS:
            self._close(tag)

    def _ends_furniture(self, tag: str) -> bool:
        return (
            self._open[-1].tag == tag
            and self._open[-1].furniture is not self._open[-2].furniture
        )

    def _add(self, text: str) -> None:
        if not (self._open[-1].hidden or self._open[-1].embedded):
            self._parts.append(text)
            self._linked_characters += (
                len("".join(text.split())) if self._open[-1].linked else 0
            )

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            text = " ".join(words)
            n_unspaced_words = (
                0 if text.isascii() else len(_TWO_UNSPACED_LETTERS.findall(text))
            )
            link_density = self._linked_characters / (len(text) - len(words) + 1)
            self._blocks.append(
                _Block(
                    text, len(words) + n_unspaced_words, link_density, self._open[-1]
                )
            )
        self._parts, self._linked_characters = [], 0


def extract_text_blocks(html: Column) -> Column:
    """Return a page's text blocks in document order as an array of `_BLOCK_TYPE`. Null pages give an empty array."""

    @arrow_udf(from_arrow_type(pa.list_(_BLOCK_TYPE)))
    def parse_pages(pages: pa.Array) -> pa.Array:
        return pa.array(
            (_BlockExtractor(page).blocks() for page in iter_texts(pages)),
            pa.list_(_BLOCK_TYPE),
        )

    return parse_pages(html)


def with_block_features(blocks: Column) -> Column:
    """Map each block to (text, features): its markup context plus text metrics for it and both neighbours."""

    def build_features(block: Column, i: Column) -> Column:
        window = (block, get(blocks, i - 1), get(blocks, i + 1))
        context = [
            block[field]
            for field in ("furniture", "beside_article", "in_article", "in_prose")
        ]
        metrics = [
            neighbour[metric]
            for neighbour in window
            for metric in ("words", "link_density")
        ]
        features = array(
            *(coalesce(value.cast("double"), lit(0.0)) for value in context + metrics)
        )
        return struct(block["text"].alias("text"), features.alias("features"))

    return transform(blocks, build_features)
