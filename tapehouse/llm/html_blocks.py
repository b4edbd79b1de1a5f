"""Parse HTML into text blocks, each with its preceding tags and its position in the element tree."""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

BLOCKS_TYPE = """array<struct<tags: string, text: string, box: int, box_end: int, box_kind: int, style: int, article: int,
    is_furniture: boolean, is_links: boolean, heading: int>>"""

# Default styles for text with no CSS class: in a prose element, directly in a container, or directly in a table cell.
PLAIN, BARE, CELL = range(3)

# HTML tags by role: skipped content, line breaks, prose and containers.
_SKIPPED_TAGS = "script style title textarea noscript template iframe svg select button"
_BREAK_TAGS = frozenset("br hr".split())
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption address hgroup".split()
)
_CONTAINER_TAGS = frozenset(
    """div section article main header footer nav aside form fieldset menu dialog details summary center
    table caption thead tbody tfoot tr td th""".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags, and class, id or role keywords, that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu toolbar topbar breadcrumb breadcrumbs pagination pager header masthead banner
    footer foot contentinfo copyright legal disclaimer sidebar side rail aside complementary widget
    related recommended trending share sharing social newsletter subscribe signup login
    cookie cookies consent gdpr notice alert modal popup dialog
    ad ads advert adverts advertisement sponsor sponsored promo comment comments discussion reply replies""".split()
)

# Tags that may wrap a page's entire content.
_WRAPPER_TAGS = frozenset("div section article main form table td".split())

# Characters that separate links in navigation menus.
_LINK_SEPARATORS = " \t\r\n\xa0|·•»›>/,-–—"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | ({"|".join(_SKIPPED_TAGS.split())})(?=[\s/>]) {_ATTRIBUTES} (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
            | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) (?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes describe an element without identifying it: "has-sidebar" is not itself a sidebar.
_MODIFIER = re.compile(r"(?<![A-Za-z])(?:has|with|without|no)[-_A-Z]\S*")
_OVERLONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    """A text segment uninterrupted by block-level tags.

    Attributes:
        tags: The tags since the previous block, as space-separated tokens.
        box: The index of the nearest container element. Subsequent elements through ``box_end`` are its descendants.
        box_kind: A hash of the tags and classes on the path to the container.
        style: A hash of the classes between the container and the text, or a default style if there are none.
        article: The index of the enclosing ``article`` element, or 0 if there is none.
        is_furniture: Whether it is marked up as boilerplate: menu, header, footer, sidebar, notice, ad, form or comment.
        is_links: Whether more than 75% of it is link text.
        heading: The heading level, or 0 if it is not a heading.
    """

    tags: str
    text: str
    box: int
    box_end: int
    box_kind: int
    style: int
    article: int
    is_furniture: bool
    is_links: bool
    heading: int


def parse_page_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    parser = _BlockParser()
    parts = _MARKUP.split(html)
    parser.add_text(parts[0])
    for name, attributes, text in zip(
        parts[2::4], parts[3::4], parts[4::4], strict=True
    ):
        if name:
            parser.add_tag(name.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


@dataclass(slots=True)
class _Element:
    """A parsed element. ``parent``, ``box``, ``article`` and ``end`` are element indices; the root is index 0."""

    name: str = ""
    parent: int = 0
    box: int = 0
    article: int = 0
    kind: int = 0
    style: int = 0
    is_furniture: bool = False
    end: int = 0
    size: int = 0
    n_children: int = 0
    has_landmark: bool = False


@lru_cache(maxsize=4096)
def _read_attributes(attributes: str, with_id: bool) -> tuple[str, str, bool]:
    """Return a selector of the classes (and id, if ``with_id``), its digit-free form, and a hidden/boilerplate flag."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes, element_id, role = (attrs.get(key, "") for key in ("class", "id", "role"))
    names = re.findall(
        r"[A-Z]?[a-z0-9]+|[A-Z]+", _MODIFIER.sub("", f"{classes} {element_id} {role}")
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    has_boilerplate_name = any(
        name.lower().rstrip("0123456789") in _BOILERPLATE_NAMES for name in names
    )
    selector = "".join(
        f".{label}"
        for label in (f"{classes} {element_id}" if with_id else classes).split()
    )
    return selector, re.sub(r"\d+", "", selector), is_hidden or has_boilerplate_name


def _digest(text: str, seed: int) -> int:
    return zlib.crc32(text.encode(), seed) >> 1 if text else seed


class _BlockParser:
    """A non-recursive HTML parser that tolerates unclosed elements and unmatched end tags."""

    def __init__(self) -> None:
        self._elements = [_Element()]
        self._current = 0
        self._n_open = dict.fromkeys(_PROSE_TAGS | _CONTAINER_TAGS, 0)
        self._blocks: list[tuple[str, str, _Element, bool]] = []
        self._tags: list[str] = []
        self._texts: list[str] = []
        self._in_link, self._link_excess = False, 0

    def add_text(self, text: str) -> None:
        text = unescape(_OVERLONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
        self._texts.append(text)
        self._link_excess += len(text.strip(_LINK_SEPARATORS)) * (
            1 if self._in_link else -3
        )

    def add_tag(self, tag: str, attributes: str) -> None:
        name = tag.removeprefix("/")
        normalized_selector = ""
        if name == "a":
            self._in_link = name == tag and "href" in attributes.lower()
        elif name in _BREAK_TAGS:
            self._end_block()
        elif name in self._n_open:
            self._end_block()
            if name == tag:
                selector, normalized_selector, is_boilerplate = _read_attributes(
                    attributes, with_id=name == "div"
                )
                self._open(name, selector, is_boilerplate or name in _BOILERPLATE_TAGS)
            elif self._n_open[name]:
                while self._close() != name:
                    continue
        self._tags.append(f"<{tag}{normalized_selector}>")

    def _open(self, name: str, selector: str, is_boilerplate: bool) -> None:
        while self._elements[self._current].name in (
            "p",
            *_IMPLIED_END_TAGS.get(name, "").split(),
        ):
            self._close()
        parent = self._elements[self._current]
        element_idx = len(self._elements)
        parent.n_children += 1
        column = str(parent.n_children) if name == "td" else ""
        container_idx, style = (
            (element_idx, PLAIN)
            if name in _CONTAINER_TAGS
            else (parent.box, _digest(selector, parent.style))
        )
        article_idx = element_idx if name == "article" else parent.article
        path_hash = _digest(name + column + selector, parent.kind)
        self._elements.append(
            _Element(
                name,
                self._current,
                container_idx,
                article_idx,
                path_hash,
                style,
                is_boilerplate,
            )
        )
        self._current = element_idx
        self._n_open[name] += 1

    def _close(self) -> str:
        element = self._elements[self._current]
        parent = self._elements[element.parent]
        element.end = parent.end = len(self._elements) - 1
        element.has_landmark |= element.name in ("h1", "main")
        parent.has_landmark |= element.has_landmark
        parent.size += (
            element.size if element.has_landmark or not element.is_furniture else 0
        )
        self._current, self._in_link = element.parent, False
        self._n_open[element.name] -= 1
        return element.name

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            element = self._elements[self._current]
            element.size += len(text)
            self._blocks.append(
                (" ".join(self._tags), text, element, self._link_excess > 0)
            )
            self._tags = []
        self._texts, self._link_excess = [], 0

    def finish(self) -> list[Block]:
        """Close any open elements, propagate boilerplate flags to descendants and return the blocks.

        A wrapper around the headline and most of the remaining text is not boilerplate, regardless of its class.
        """
        self._end_block()
        while self._current:
            self._close()
        root, *descendants = self._elements
        for element in descendants:
            wraps_page = (
                element.has_landmark
                and 2 * element.size > root.size
                and element.name in _WRAPPER_TAGS
            )
            is_boilerplate = element.is_furniture and not wraps_page
            element.is_furniture = (
                is_boilerplate or self._elements[element.parent].is_furniture
            )

        def build_block(tags: str, text: str, node: _Element, is_links: bool) -> Block:
            container = self._elements[node.box]
            style = (
                node.style
                if node is not container
                else CELL if node.name in ("td", "th") else BARE
            )
            layout_fields = node.box, container.end, container.kind, style, node.article
            return Block(
                tags,
                text,
                *layout_fields,
                node.is_furniture,
                is_links,
                _HEADING_LEVELS.get(node.name, 0),
            )

        return [build_block(*raw_block) for raw_block in self._blocks]
