"""Parse a page's HTML into a tree of layout containers and their text."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag categories. All other tags are treated as inline.
CONTAINER_TAGS = set(
    "address article aside center details dialog div dl fieldset figure footer form header".split()
)
CONTAINER_TAGS |= set("main menu nav ol section table td ul".split())
TEXT_BLOCK_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
LINE_BREAK_TAGS = {"br", "hr"}
IGNORED_TAGS = set(
    "area base body col embed head html img input link meta param source track wbr".split()
)
BOILERPLATE_TAGS = set("aside button dialog footer form menu nav select svg".split())
# Maps a start tag to the open elements it implicitly closes. Every block tag also closes an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id and role attributes that indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright discussion footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe widget""".split()
)
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}

TOKEN_PATTERN = re.compile(
    r"""<(?:(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)


@dataclass
class Node:
    """A layout container. Its `key` hashes the site and DOM path, so it is stable across a site's pages.

    parent: the index of the parent node, which precedes this one.
    style: the ordered signatures of its children, which describe its layout.
    """

    key: int
    parent: int
    signature: str = ""
    is_furniture: bool = False
    is_article: bool = False
    has_title: bool = False
    chars: int = 0
    link_chars: int = 0
    style: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)
    pieces: list[str] = field(default_factory=list)


class Element(NamedTuple):
    """An open element, with the index of the node that receives its text and the stack index of the nearest block."""

    tag: str
    node: int
    block: int


class Page:
    """A page parsed into nodes, root first. As in a browser, missing end tags are implied and unmatched ones ignored."""

    def __init__(self, html: str, site_key: int) -> None:
        self.nodes = [Node(site_key, parent=0)]
        self._pieces: list[tuple[int, str]] = []
        self._stack = [Element("", 0, 0)]
        self._open: Counter[str] = Counter()
        parts = TOKEN_PATTERN.split(html)
        self._add_text(parts[0])
        for is_end, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if tag:
                self._add_tag(tag.lower(), bool(is_end), attributes)
            if text:
                self._add_text(text)

    def text(self, node_indexes: Container[int]) -> str:
        """Return the text of the given nodes in document order, with whitespace collapsed."""
        return " ".join(
            "".join(
                [text if index in node_indexes else " " for index, text in self._pieces]
            ).split()
        )

    def _add_text(self, text: str) -> None:
        index = self._stack[-1].node
        node, text = self.nodes[index], unescape(text)
        self._pieces.append((index, text))
        node.pieces.append(text)
        node.chars += (char_count := len(text.strip()))
        if self._open.get("a") and not self._open.get("h1"):
            node.link_chars += char_count

    def _add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        is_block = tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS
        if is_block or tag in LINE_BREAK_TAGS:
            self._pieces.append((0, " "))
            self.nodes[self._stack[-1].node].pieces.append("\n")
        if is_end:
            if self._open.get(tag):
                while self._close() != tag:
                    pass
        elif is_block:
            self._end_implied(tag)
            self._start(tag, attributes, len(self._stack))
        elif (
            tag not in IGNORED_TAGS
            and tag not in LINE_BREAK_TAGS
            and (tag == "a" or not attributes.endswith("/"))
        ):
            self._start(tag, attributes, self._stack[-1].block)

    def _close(self) -> str:
        tag = self._stack.pop().tag
        self._open[tag] -= 1
        return tag

    def _end_implied(self, tag: str) -> None:
        while (
            block_tag := self._stack[self._stack[-1].block].tag
        ) == "p" or block_tag in IMPLIED_END_TAGS.get(tag, ()):
            while self._close() != block_tag:
                pass

    def _start(self, tag: str, attributes: str, block_index: int) -> None:
        """Open an element. Containers, named blocks and boilerplate become nodes; others merge into their parent."""
        index = self._stack[-1].node
        parent = self.nodes[index]
        is_block = block_index == len(self._stack)
        signature = tag
        is_boilerplate = False
        is_article = False
        if attributes or tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS:
            signature, is_boilerplate, is_article = self._describe(tag, attributes)
        if is_block:
            parent.style.append(signature)
        if tag in CONTAINER_TAGS or is_boilerplate or (is_block and signature != tag):
            ordinal = parent.children[signature] = parent.children.get(signature, 0) + 1
            key = xxh3_64_intdigest(f"{parent.key}/{signature}[{ordinal}]") >> 1
            self.nodes.append(Node(key, index, signature, is_boilerplate, is_article))
            index = len(self.nodes) - 1
        if tag == "h1":
            self.nodes[index].has_title = True
        self._stack.append(Element(tag, index, block_index))
        self._open[tag] += 1

    def _describe(self, tag: str, attributes: str) -> tuple[str, bool, bool]:
        """Return `(signature, is_boilerplate, is_article)` for an element, based on its markup."""
        attrs = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        names = " ".join(
            [attrs.get("class", ""), attrs.get("id", ""), attrs.get("role", "")]
        )
        # Ignore names such as "has-sidebar", which describe the page, and numbers, which vary between pages.
        element_names = re.sub(r"\b(?:has|with|no|tag|category)-\S+", "", names)
        words = {
            word.lower()
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", element_names)
        }
        in_article = (
            self._open["article"] or self._open["main"] or words & ARTICLE_KEYWORDS
        )
        is_header = (tag == "header" or "header" in words) and not in_article
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_article = (
            tag in ("article", "main")
            or attrs.get("role") == "main"
            or "articleBody" in attrs.values()
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or is_header
            or is_hidden
            or bool(words & BOILERPLATE_KEYWORDS)
        )
        return ".".join([tag, *sorted(words)]), is_boilerplate, is_article
