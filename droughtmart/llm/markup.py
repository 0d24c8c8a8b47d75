"""Lenient HTML parsing that splits a web page into plain-text blocks and classifies each by its markup."""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

# Block roles inferred from markup: boilerplate, unclassified and main content.
FURNITURE, UNMARKED, ARTICLE = range(3)

# HTML tags by category. All other tags are treated as inline.
_RAW_TAGS = "script style title textarea noscript iframe noframes"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_STRUCTURAL_TAGS = frozenset("html head body hr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "tr": {"tr"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(("dt", "dd"), {"dt", "dd"})
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
# Words in a class, id or role that suggest boilerplate. Headers count only outside the main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Classes with these prefixes describe an element's features or topic rather than its role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*")

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"""<(?: ({_RAW_TAGS.replace(" ", "|")}) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
            | (/?) ([a-z][^\s/>]*) ({_ATTRIBUTES}) (?:>|\Z)
            | !-- (?:-?>|.*?(?:--!?>|\Z))
            | [!?] [^>]* (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DISPLAY_NONE = re.compile(r"(?i)display\s*:\s*none")

# Boilerplate confidence levels, and content zones from outermost to innermost.
_NO, _PERHAPS, _SURELY = range(3)
_PAGE, _MAIN, _STORY = range(3)


class Block(NamedTuple):
    """A paragraph, heading, list item or table cell. Blocks at the same site template position share a ``slot``."""

    text: str
    slot: int
    role: int


@dataclass(slots=True)
class _Element:
    tag: str = ""
    path: int = 0
    label: int = 0
    furniture: int = _NO
    zone: int = _PAGE
    # The enclosing block element; only set for inline elements.
    holder: "_Element | None" = None

    def child(self, tag: str, raw_attrs: str) -> "_Element":
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        names = " ".join(
            [attrs[name] for name in ("class", "id", "role") if name in attrs]
        )
        words = (
            [
                word.lower()
                for word in _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names))
            ]
            if names
            else ()
        )
        boilerplate_level = self.furniture
        zone = self.zone
        is_hidden = "hidden" in attrs or (
            "style" in attrs and _DISPLAY_NONE.search(attrs["style"])
        )
        if (
            is_hidden
            or tag in _BOILERPLATE_TAGS
            or (tag == "article" and zone == _STORY)
        ):
            boilerplate_level = _SURELY
        elif (
            tag == "form"
            or not _BOILERPLATE_WORDS.isdisjoint(words)
            or (zone == _PAGE and "header" in (tag, *words))
        ):
            boilerplate_level = max(boilerplate_level, _PERHAPS)
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag, self.path, self.label, boilerplate_level, zone, self.holder or self
            )
        tag_and_role = (tag, attrs.get("role"))
        zone = max(
            zone,
            (
                _STORY
                if "article" in tag_and_role
                else _MAIN if "main" in tag_and_role else _PAGE
            ),
        )
        label = zlib.crc32(" ".join(words).encode()) if words else self.label
        return _Element(
            tag, zlib.crc32(tag.encode(), self.path), label, boilerplate_level, zone
        )


class _BlockParser:
    """Tracks the stack of open elements and ends the current text block at each block element boundary."""

    def __init__(self):
        self.blocks: list[tuple[str, int, int | None]] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._pieces = []
        self._only_links = True
        self._seen_content = set()

    def text(self, text: str) -> None:
        element = self._open[-1]
        if element.holder is None or element.furniture <= element.holder.furniture:
            self._pieces.append(text := html.unescape(text))
            self._only_links &= self._open_tags["a"] > 0 or not any(
                map(str.isalnum, text)
            )

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._holder().tag, ()):
                self.end(self._holder().tag)
        elif tag in _VOID_TAGS or (tag != "a" and raw_attrs.endswith("/")):
            self._pieces.append(" " if tag == "br" else "")
            return
        element = self._open[-1].child(tag, raw_attrs)
        self._open.append(element)
        self._open_tags[tag] += 1
        if (
            tag == "main" or (tag == "h1" and element.zone)
        ) and tag not in self._seen_content:
            # Forms and elements flagged only by name are not boilerplate if they wrap the main content.
            self._seen_content.add(tag)
            for wrapper in self._open if element.furniture == _PERHAPS else ():
                wrapper.furniture = _NO

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].holder is None:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            container = self._holder()
            is_menu = (
                self._only_links
                and container.zone < _STORY
                and container.tag not in _HEADING_TAGS
            )
            zone = None if container.furniture or is_menu else container.zone
            self.blocks.append((text, container.path << 31 ^ container.label, zone))
        self._pieces, self._only_links = [], True

    def _holder(self) -> _Element:
        return self._open[-1].holder or self._open[-1]


def read_blocks(page: str) -> list[Block]:
    """Parse a page into text blocks in document order, decoding character references and collapsing whitespace.

    Scripts, styles, HTML comments and inline boilerplate such as buttons are dropped. Menus, page headers, footers,
    sidebars, forms, hidden elements and elements named like notices, adverts or user comments are classified as
    boilerplate (``FURNITURE``). If the page marks its main content (``ARTICLE``), so is everything outside it.
    """
    parser = _BlockParser()
    parts = _MARKUP.split(page)
    parser.text(parts[0])
    for closing, tag, raw_attrs, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if tag and (tag := tag.lower()) in _STRUCTURAL_TAGS:
            parser.end_block()
        elif closing:
            parser.end(tag)
        elif tag:
            parser.start(tag, raw_attrs)
        if text:
            parser.text(text)
    parser.end_block()
    content_zone = max((zone for *_, zone in parser.blocks if zone), default=_PAGE)
    role = ARTICLE if content_zone else UNMARKED
    return [
        Block(text, slot, role if zone == content_zone else FURNITURE)
        for text, slot, zone in parser.blocks
    ]
