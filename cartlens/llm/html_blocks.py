"""Segment HTML into leaf text blocks, each with its ancestor tag path.

A path is a feature bitmask held in one integer, so its size is independent of nesting depth.
Parsing is linear in the page size, and tolerates unclosed and unmatched tags as a browser would.
"""

import re
import zlib
from collections import Counter
from functools import lru_cache, reduce
from html import unescape
from operator import and_
from typing import NamedTuple

# Elements that start a new block. Semantic tags also indicate the type of content.
_SEMANTIC_TAGS = (
    """address article aside blockquote button dd dialog figcaption footer form h1 h2
    h3 h4 header label li main menu nav p pre td th""".split()
)
_NEUTRAL_TAGS = (
    """body caption center details div dl dt fieldset figure h5 h6 hgroup hr html
    legend ol section summary table tbody tfoot thead tr ul""".split()
)
_BLOCK_TAGS = frozenset(_SEMANTIC_TAGS + _NEUTRAL_TAGS)
# Elements without an end tag, and elements whose content is not rendered as text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in class, id and role attributes, grouped by the page section they indicate.
HINTS = {
    "content": "article content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "header": "banner header masthead topbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary recommended related share side sidebar social widget",
    "notice": "alert consent cookie cookies disclaimer gdpr modal notice popup",
    "advert": "ad ads advert advertisement promo sponsor sponsored",
    "form": "login newsletter search signup subscribe",
    "comments": "comment comments discussion replies reply responses",
}

_FEATURES = ["unseen", "a", *_SEMANTIC_TAGS, *(f".{kind}" for kind in HINTS)]
# Bit flag for each tag and each dot-prefixed hint category. Other attribute words are hashed.
BIT = {name: 1 << index for index, name in enumerate(_FEATURES)}
NAMED_BITS, PATH_BITS = len(BIT), 63
_HINT_BIT = {
    word: BIT[f".{kind}"] for kind, words in HINTS.items() for word in words.split()
}
# Features that a wrapper around the article may have: a full-page postback form, or a container
# named after the columns it holds. Landmarks indicate that such a wrapper spans the entire page.
_WRAPPER_MASK = sum(BIT[name] for name in ("form", ".form", ".menu", ".sidebar"))
_LANDMARK_MASK = sum(
    BIT[name] for name in "article footer header main .footer .header".split()
)

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|iframe|noscript)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
_LONG_CHAR_REF = re.compile(r"&#\d{100,};?")
_MAX_CACHED_LENGTH = 200


class Block(NamedTuple):
    """A text block. ``closed`` and ``opened`` count the elements exited and entered before it."""

    text: str
    path: int
    link_share: float
    closed: int
    opened: int


def extract_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _ParserState()
    tokens = iter(_MARKUP.split(html))
    parser.add_text(next(tokens))
    for _, closing, tag, attributes, text in zip(*[tokens] * 5):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        if text:
            parser.add_text(text)
    parser.end_block()
    return _clear_page_wrappers(parser.blocks)


def _clear_page_wrappers(blocks: list[Block]) -> list[Block]:
    """Clear the features of full-page wrappers, which carry no signal about individual blocks."""
    wrapper_bits = reduce(and_, (block.path for block in blocks), _WRAPPER_MASK)
    if wrapper_bits and any(block.path & _LANDMARK_MASK for block in blocks):
        return [block._replace(path=block.path & ~wrapper_bits) for block in blocks]
    return blocks


class _ParserState:
    """Tracks the stack of open elements and the current block while parsing a page."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        # One entry per open element: (tag, path, nearest block-level tag, possibly its own).
        self._open = [("", 0, "")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._path, self._linked = -1, 0
        self._depth = self._shallowest = 0
        self._step = (0, 0)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            for unclosed in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1][2] == unclosed:
                    self.close(unclosed)
        if tag == "br":
            self.add_text(" ")
        elif tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            _, path, block_tag = self._open[-1]
            get_features = (
                _cached_features if len(attributes) <= _MAX_CACHED_LENGTH else _features
            )
            element_bits = get_features(tag, attributes)
            path = (
                path & ~_WRAPPER_MASK if element_bits & BIT["main"] else path
            ) | element_bits
            self._open.append((tag, path, tag if tag in _BLOCK_TAGS else block_tag))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            innermost = self._open[-1][0]
            if (
                innermost in _BLOCK_TAGS
                and tag not in _BLOCK_TAGS
                and tag not in _HIDDEN_TAGS
            ):
                break
            self._open.pop()
            self._open_tags[innermost] -= 1
            if innermost == tag:
                break
        self._shallowest = min(self._shallowest, len(self._open))

    def add_text(self, text: str) -> None:
        path = self._open[-1][1]
        if path & BIT["unseen"]:
            return
        text = unescape(_LONG_CHAR_REF.sub("�", text)) if "&" in text else text
        if text.strip():
            if not self._pieces:
                self._step = (
                    self._depth - self._shallowest,
                    len(self._open) - self._shallowest,
                )
                self._depth = self._shallowest = len(self._open)
            self._path &= path
            self._linked += len(text) if path & BIT["a"] else 0
        elif not self._pieces:
            return
        self._pieces.append(text)

    def end_block(self) -> None:
        if self._pieces:
            text = "".join(self._pieces)
            normalised = " ".join(text.split())
            self.blocks.append(
                Block(normalised, self._path, self._linked / len(text), *self._step)
            )
            self._pieces, self._path, self._linked = [], -1, 0


def _features(tag: str, attributes: str) -> int:
    """Return the feature bits that one element adds to the path."""
    bits = BIT["unseen"] if tag in _HIDDEN_TAGS else BIT.get(tag, 0)
    if tag in ("html", "body"):
        return bits
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if (
            name == "hidden"
            or name == "style"
            and "display:none" in value.lower().replace(" ", "")
        ):
            bits |= BIT["unseen"]
        elif name == "role" and value.strip("\"'").lower() == "main":
            bits |= BIT["main"]
        elif name in ("class", "id", "role"):
            # Ignore names like "has-sidebar" and "tag-cookies", which do not describe the element.
            value = re.sub(r"\b(?:has|with|no|tag|category)-\S*", "", value)
            for word in map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", value)):
                bit_index = NAMED_BITS + zlib.crc32(word.encode()) % (
                    PATH_BITS - NAMED_BITS
                )
                bits |= _HINT_BIT.get(word, 1 << bit_index)
    if tag == "a":
        # A named anchor without an href is not a link, and is often left unclosed.
        return (
            bits & ~BIT["a"]
            if attributes and "href" not in attributes.lower()
            else bits
        )
    # Hide inline adverts, since they have no block of their own to label.
    is_inline_advert = (
        bits & BIT[".advert"] and tag in ("span", "ins") and attributes[-1] != "/"
    )
    return bits | BIT["unseen"] if is_inline_advert else bits


_cached_features = lru_cache(1 << 14)(_features)
