"""A lenient, single-pass, non-recursive HTML parser that produces elements and text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Element categories from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)
# Start tag -> (tags it implicitly closes, scope boundaries). An element stays open if a boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ()),
}

# Every alternative can match to the end of the input, which avoids backtracking on unterminated markup.
_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    names: str
    parent: Element | None
    start: int
    end: int = 0


@dataclass
class Block:
    """Text between two block-level tags or line breaks, with whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page, with its ``elements`` (body first) and visible text ``blocks`` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("body", "", None, 0)]
        self.blocks: list[Block] = []
        # Stack of open tags: (tag name, nearest block-level element, whether the content is hidden).
        self._open = [("body", self.elements[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])
        self._pieces: list[str] = []
        self._link_chars = 0

        position = 0
        while markup := _MARKUP_PATTERN.search(html, position):
            self._text(html[position : markup.start()])
            position = markup.end()
            closing_slash = markup[1]
            tag = (markup[2] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if closing_slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_TAGS:
                end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                    html, position
                )
                position = end_match.start() if end_match else len(html)
            else:
                self._start_tag(tag, markup[3])
        self._text(html[position:])
        self._end_block()
        self._close_from(0)

    def _text(self, raw: str) -> None:
        if raw and not self._open[-1][2]:
            # Replace oversized numeric references: no code point is this long, and they can exceed int()'s digit limit.
            text = (
                unescape(re.sub(r"&#\d{99,};?", "\ufffd", raw)) if "&" in raw else raw
            )
            self._pieces.append(text)
            if self._depths["a"]:
                self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(Block(text, self._link_chars, self._open[-1][1]))
        self._pieces, self._link_chars = [], 0

    def _innermost(self, tags) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, is_hidden = self._open[-1]
            if tag in _BLOCK_TAGS and not is_hidden:
                self._end_block()
            element.end = len(self.blocks)
            self._depths[tag].pop()
            self._open.pop()

    def _start_tag(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._depths["p"]:
            self._close_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        _, element, is_hidden = self._open[-1]
        if (tag in _BLOCK_TAGS or tag == "br") and not is_hidden:
            self._end_block()
        if tag in _VOID_TAGS or tag == "svg" and raw_attributes.endswith("/"):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        if tag == "a" and "href" not in attributes:
            return
        is_hidden = (
            is_hidden
            or tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        if tag in _BLOCK_TAGS:
            names = " ".join(
                attributes[name]
                for name in ("class", "id", "role")
                if name in attributes
            )
            element = Element(tag, names, element, len(self.blocks))
            self.elements.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_hidden))

    def _end_tag(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if not depth:
            if tag in ("p", "br"):
                self._end_block()
            return
        _, element, is_hidden = self._open[depth]
        # An inline formatting end tag does not close a block-level element opened inside it.
        if (
            tag in _BLOCK_TAGS
            or tag == "a"
            or is_hidden
            or element is self._open[-1][1]
        ):
            self._close_from(depth)
