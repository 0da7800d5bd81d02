"""Parse HTML into blocks of visible text, each linked to its element in the DOM tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by rendering behaviour.
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_FORMATTING_TAGS = _parse_name_set(
    "b big code em font i mark nobr s small strike strong sub sup tt u"
)
_INVISIBLE_TAGS = _parse_name_set(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video"
)
_BLOCK_TAGS = _parse_name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul"
)
# Maps a start tag to the open elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and ARIA roles that mark boilerplate, then class/id keywords that suggest boilerplate or article content.
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer header menu nav")
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer discussion foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo recommended related replies reply respond share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_WORDS = _parse_name_set("article content entry main post story")

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "tag-social" describe related content, not the element's own role.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

ARTICLE_RANK = 3


@dataclass(eq=False, slots=True)
class Element:
    """A node in the DOM tree.

    ``article_rank`` is the strongest article signal on this element or an ancestor: a class/id keyword (1),
    main-content markup (2) or article markup (3). ``n_chars`` and ``has_headline`` include all descendants.
    """

    tag: str
    parent: Element | None = None
    depth: int = 0
    hidden: bool = False
    in_link: bool = False
    article_rank: int = 0
    declared_boilerplate: bool = False
    suspected_boilerplate: bool = False
    n_chars: int = 0
    has_headline: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """Whitespace-normalized text between two block boundaries, with its link density (``link_share``)."""

    text: str
    link_share: float
    element: Element

    @property
    def n_plain_chars(self) -> float:
        """The length of the text outside links."""
        return len(self.text) * (1 - self.link_share)


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    role = (attributes.get("role") or "").lower()
    tokens = set()
    if attributes and tag not in ("html", "body"):
        class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        tokens = set(
            map(
                str.lower,
                _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", class_and_id)),
            )
        )
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        rank = ARTICLE_RANK
    else:
        rank = 2 if "main" in (tag, role) else int(bool(tokens & _ARTICLE_WORDS))
    # An article header contains the headline, whereas a page header is boilerplate.
    in_article = parent.article_rank > 1 or (rank > 0 and "main" not in tokens)
    suspected = (
        tag == "form"
        or bool(tokens & _BOILERPLATE_WORDS)
        or ("header" in tokens and not in_article)
    )
    declared = role in _BOILERPLATE_ROLES or (
        tag in _BOILERPLATE_TAGS and not (tag == "header" and in_article)
    )
    hidden = (
        tag in _INVISIBLE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
    return Element(
        tag,
        parent,
        parent.depth + 1,
        hidden=parent.hidden or hidden,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        article_rank=max(rank, parent.article_rank),
        declared_boilerplate=declared,
        suspected_boilerplate=suspected,
        has_headline=tag in ("h1", "main"),
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element("document")]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._open_blocks = [self._current]
        self._pieces: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in _BLOCK_TAGS and not (
            self._current.hidden and self._current.tag not in _BLOCK_TAGS
        ):
            self._end_block()
            while self._open_blocks[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open_blocks[-1].tag)
        if tag not in _VOID_TAGS and tag not in _FORMATTING_TAGS:
            self._current = _build_element(tag, dict(attrs), self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_current().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._pieces.append((data, self._current))

    def close(self) -> None:
        # Unparsed input starting with an opening bracket is a truncated tag or comment.
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._current.parent:
            self._close_current()
        self._end_block()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _close_current(self) -> Element:
        closed, self._current = self._current, self._current.parent
        if closed.tag in _BLOCK_TAGS:
            if not closed.hidden:
                self._end_block()
            self._open_blocks.pop()
        self._open_tags[closed.tag] -= 1
        self._current.n_chars += closed.n_chars
        self._current.has_headline |= closed.has_headline
        return closed

    def _end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if fragments and (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            char_counts = Counter()
            for data, element in fragments:
                char_counts[element] += len(data.strip())
            char_counts = +char_counts
            link_share = (
                sum(count for element, count in char_counts.items() if element.in_link)
                / char_counts.total()
            )
            # Attribute the block to a suspected boilerplate inline element if it contains all of the text.
            first = next(iter(char_counts))
            element = (
                first
                if len(char_counts) == 1 and first.suspected_boilerplate
                else self._open_blocks[-1]
            )
            self._open_blocks[-1].n_chars += len(text)
            self.blocks.append(Block(text, link_share, element))


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the visible blocks and all elements in document order. Malformed HTML is repaired and never raises."""
    parser = _BlockParser()
    parser.feed(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    return parser.blocks, parser.elements


def tree_distance(left: Element, right: Element) -> int:
    """Return the number of edges between two elements in the same DOM tree."""
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance
