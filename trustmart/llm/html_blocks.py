"""Split an HTML page into leaf text blocks, each annotated with features of its ancestor path."""

import re
import zlib
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: block-level elements, void elements, and elements whose text is not rendered.
BLOCK_TAGS = (
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header legend li main menu nav ol p pre section summary table td th tr ul"
).split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = "audio canvas iframe noscript object script select style svg template textarea title video".split()

# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
IMPLIED_END_TAGS |= {"tr": ("td", "th", "tr")}

# Tag names and class, id and role keywords that identify the sections of a page.
MARKER_KEYWORDS = {
    "article": "article",
    "content": "main content post entry story prose",
    "header": "header masthead banner topbar",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar",
    "footer": "footer contentinfo copyright colophon",
    "sidebar": "aside sidebar complementary widget related recommended trending share social",
    "notice": "dialog notice cookie cookies consent gdpr alert modal popup",
    "advert": "ad ads advert advertisement sponsor sponsored promo",
    "form": "form button search newsletter subscribe login signup",
    "comments": "comment comments reply replies discussion",
    "hidden": "hidden",
}
MARKER_BITS = {name: 1 << index for index, name in enumerate(MARKER_KEYWORDS)}
ALL_MARKERS = sum(MARKER_BITS.values())
CONTENT_MARKERS = MARKER_BITS["article"] | MARKER_BITS["content"]
BOILERPLATE_MARKERS = ALL_MARKERS & ~CONTENT_MARKERS

# A path is a bitmask of markers, ancestor block tags, and hash buckets for non-marker attribute words.
_NAME_HASH_BUCKETS = 16
PATH_BITS = len(MARKER_BITS) + len(BLOCK_TAGS) + _NAME_HASH_BUCKETS

_TAG_INDEX = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
_KEYWORD_TO_MARKER = {
    word: MARKER_BITS[name]
    for name, words in MARKER_KEYWORDS.items()
    for word in words.split()
}
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category|overflow)[-_]\S+")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A leaf text block. ``closed`` and ``opened`` count block elements closed and opened since the previous block."""

    text: str
    path: int
    tag: int
    link_share: float
    closed: int
    opened: int


class _Element(NamedTuple):
    tag: str
    path: int
    block_tag: str
    is_block: bool
    is_shown: bool


@lru_cache(maxsize=4096)
def _name_bits(names: str) -> int:
    bits = 0
    for word in map(
        str.lower, _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", names))
    ):
        bits |= (
            _KEYWORD_TO_MARKER.get(word)
            or 1 << PATH_BITS - 1 - zlib.crc32(word.encode()) % _NAME_HASH_BUCKETS
        )
    return bits


def _child_path(path: int, tag: str, attributes: list[tuple[str, str | None]]) -> int:
    element_bits = _KEYWORD_TO_MARKER.get(tag, 0)
    for name, value in attributes if tag not in ("html", "body") else ():
        if name in ("class", "id", "role", "itemprop"):
            element_bits |= _name_bits(value or "")
        elif name == "hidden" or (
            name == "style" and "display:none" in (value or "").replace(" ", "")
        ):
            element_bits |= MARKER_BITS["hidden"]
    # A header inside an article contains its headline, and wrapper markers do not apply to the main content.
    if path & MARKER_BITS["article"]:
        element_bits &= ~MARKER_BITS["header"]
    if tag in ("main", "article"):
        path &= ~(BOILERPLATE_MARKERS if tag == "main" else MARKER_BITS["form"])
    return (
        path
        | element_bits
        | (1 << len(MARKER_BITS) + _TAG_INDEX[tag] if tag in _TAG_INDEX else 0)
    )


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, "body", True, True)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._closed = self._opened = 0

    def end_block(self) -> None:
        if self._pieces:
            raw = "".join(self._pieces)
            current = self._stack[-1]
            text = " ".join(raw.split())
            tag = _TAG_INDEX[current.block_tag]
            self.blocks.append(
                Block(
                    text,
                    current.path,
                    tag,
                    self._linked / len(raw),
                    self._closed,
                    self._opened,
                )
            )
            self._pieces, self._linked, self._closed, self._opened = [], 0, 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            return (
                self.end_block()
                if tag == "hr"
                else self.handle_data(" " if tag == "br" else "")
            )
        is_block = tag in _TAG_INDEX
        while is_block and (unclosed_tag := self._stack[-1].block_tag) in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            if tag == "button" or not self._stack[-1].is_shown:
                break
            self.handle_endtag(unclosed_tag)
        parent = self._stack[-1]
        path = _child_path(parent.path, tag, attrs)
        # An inline element starts a block only if it adds a hidden or boilerplate marker and no text is buffered.
        new_boilerplate = path & ~parent.path & BOILERPLATE_MARKERS
        starts_block = is_block or bool(new_boilerplate and not self._pieces)
        is_shown = (
            parent.is_shown
            and tag not in HIDDEN_TAGS
            and (starts_block or not new_boilerplate & MARKER_BITS["hidden"])
        )
        if starts_block and is_shown:
            self.end_block()
            self._opened += 1
        block_tag = tag if is_block else parent.block_tag
        self._stack.append(
            _Element(
                tag,
                path if starts_block else parent.path,
                block_tag,
                starts_block,
                is_shown,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            current = self._stack[-1]
            if current.is_block and current.is_shown:
                self.end_block()
                self._closed, self._opened = self._closed + (not self._opened), max(
                    self._opened - 1, 0
                )
            self._open_tags[self._stack.pop().tag] -= 1
            if current.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._stack[-1].is_shown and (self._pieces or data.strip()):
            self._pieces.append(data)
            self._linked += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip a marked section as a comment, as browsers do; the base method raises on unknown keywords."""
        return self.parse_bogus_comment(i)


def leaf_blocks(html: str | None) -> list[Block]:
    """Return visible text blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html or ""))
    parser.close()
    parser.end_block()
    return parser.blocks
