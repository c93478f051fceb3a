"""Parse HTML into text blocks, dropping content that the markup identifies as hidden or boilerplate."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML element categories: block (starts a new line), void (has no content) and raw text (contains no markup).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies foot "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share side sidebar social sponsor sponsored subscribe topbar".split()
)
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))

_TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#\d{100,};?")


class Region(IntEnum):
    """Semantic page region, ordered by how strongly it indicates main content."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """A line of text, with its innermost enclosing block tag and whether it is mostly link text.

    ``shared_depth`` is the number of ancestor elements shared with the previous block.
    """

    text: str
    tag: str
    region: int
    is_links: bool
    shared_depth: int


def text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) for block in blocks)


def select_blocks(blocks: Iterable[Block], mask: Iterable[bool]) -> list[Block]:
    """Filter blocks by ``mask``, recomputing ``shared_depth`` relative to the previous selected block."""
    selected, depth = [], math.inf
    for block, is_selected in zip(blocks, mask):
        if is_selected:
            selected.append(
                block._replace(shared_depth=depth)
                if depth < block.shared_depth
                else block
            )
        depth = math.inf if is_selected else min(depth, block.shared_depth)
    return selected


@dataclass(slots=True)
class _Element:
    tag: str
    block_tag: str
    region: int
    in_link: bool
    silent: bool
    furniture: "_Element | None"
    first_block: int
    last_block: int | None = None


@lru_cache(maxsize=4096)
def _classify_tag(tag: str, attributes: str) -> tuple[int, bool, bool, bool]:
    """Return ``(region, is_hidden, is_boilerplate, is_header)`` for a start tag."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    words = {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(
            f"{attrs.get('class', '')} {attrs.get('id', '')}"
        )
    }
    if tag in ("html", "body"):
        return Region.UNMARKED, False, False, False
    region = Region.MAIN if "main" in (tag, role) else Region.UNMARKED
    if "article" in (tag, role) or attrs.get("itemprop") == "articleBody":
        region = Region.ARTICLE
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    is_header = (tag == "header" or "header" in words) and words.isdisjoint(
        _ARTICLE_WORDS
    )
    return region, bool(is_hidden), is_boilerplate, is_header


class _BlockParser:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags as a browser does."""

    def __init__(self) -> None:
        self.open = [_Element("", "body", Region.UNMARKED, False, False, None, 0)]
        self.open_tags = Counter()
        self.blocks: list[tuple[Block, _Element | None]] = []
        self.parts: list[str] = []
        self.link_length = 0
        self.shared_depth = 0

    def text(self, text: str) -> None:
        element = self.open[-1]
        if not element.silent:
            self.parts.append(
                unescape(_OVERLONG_REFERENCE_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self.link_length += len(self.parts[-1].strip()) if element.in_link else 0

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                element = self.open[-1]
                is_links = 2 * self.link_length > len(text)
                block = Block(
                    text, element.block_tag, element.region, is_links, self.shared_depth
                )
                self.blocks.append((block, element.furniture))
                self.shared_depth = len(self.open)
            self.parts, self.link_length = [], 0

    def start(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            while tag != "br" and (
                (open_tag := self.open[-1].block_tag) == "p"
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.end(open_tag)
        if tag in _VOID_TAGS or tag in ("svg", "math") and attributes.endswith("/"):
            return
        parent = self.open[-1]
        region, is_hidden, is_boilerplate, is_header = _classify_tag(tag, attributes)
        is_boilerplate = (
            is_boilerplate or is_header and parent.region == Region.UNMARKED
        )
        element = _Element(
            tag,
            tag if is_block else parent.block_tag,
            max(region, parent.region),
            parent.in_link or tag == "a",
            parent.silent or is_hidden or is_boilerplate and not is_block,
            parent.furniture,
            len(self.blocks),
        )
        if is_boilerplate:
            element.furniture = element
        self.open.append(element)
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            if self.open[-1].tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                self.end_block()
            element = self.open.pop()
            element.last_block = len(self.blocks)
            self.shared_depth = min(self.shared_depth, len(self.open))
            self.open_tags[element.tag] -= 1
            if element.tag == tag:
                break

    def content(self) -> list[Block]:
        """Return the non-boilerplate blocks. An element that wraps the headline and most of the text, such as
        a page-wide form, counts as content unless it is a ``header`` or ``nav``."""
        self.end_block()
        blocks = [block for block, _ in self.blocks]
        wrapper = next(
            (boilerplate for block, boilerplate in self.blocks if block.tag == "h1"),
            None,
        )
        if wrapper:
            wrapped_blocks = blocks[wrapper.first_block : wrapper.last_block]
            if wrapper.tag in ("header", "nav") or 2 * text_length(
                wrapped_blocks
            ) <= text_length(blocks):
                wrapper = None
        return select_blocks(
            blocks,
            (
                boilerplate is None or boilerplate is wrapper
                for _, boilerplate in self.blocks
            ),
        )


def parse_text_blocks(html: str) -> list[Block]:
    """Parse HTML into ordered text blocks in linear time, decoding character references and collapsing whitespace."""
    parser, position = _BlockParser(), 0
    while match := _TAG_PATTERN.search(html, position):
        if position < match.start():
            parser.text(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag in _RAW_END_PATTERNS:
            position = _RAW_END_PATTERNS[tag].search(html, position).start()
        else:
            parser.start(tag, attributes)
    parser.text(html[position:])
    return parser.content()
