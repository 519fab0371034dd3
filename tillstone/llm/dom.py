"""Parse HTML into a tree of block elements with text blocks as leaves, and extract per-node features."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

# Block-level tags grouped by role. All other tags are treated as inline.
_TAGS_BY_ROLE = {
    "article": "article main",
    "menu": "nav menu",
    "header": "header hgroup",
    "footer": "footer address",
    "aside": "aside dialog",
    "form": "form fieldset legend search",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl table thead tbody tfoot tr figure details",
    "item": "li dt dd td th caption figcaption summary",
    "box": "div section center",
}
ROLES = (*_TAGS_BY_ROLE, "page")
_ROLE_BY_TAG = {
    tag: role for role, tags in _TAGS_BY_ROLE.items() for tag in tags.split()
}
_BOILERPLATE_ROLES = {"menu", "footer", "aside", "form"}

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    "script style title template noscript svg iframe object canvas audio video select textarea button".split()
)

# Open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_TERMS, _CELLS = {"dt", "dd"}, {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}

# Keywords in class names, ids and roles that indicate boilerplate or article content.
_BOILERPLATE_HINT = re.compile(
    r"\b(?:ads?|tags|top|meta|foot|side|more)\b|advert|sponsor|promo|banner|nav|menu|crumb|footer|masthead|sidebar|"
    r"widget|cookie|consent|notice|popup|modal|newsletter|subscri|signup|share|social|related|recommend|comment|"
    r"discuss|disqus|repl(?:y|ies)|pagina|copyright|legal|contentinfo|complementary"
)
_ARTICLE_HINT = re.compile(
    r"\b(?:article|content|main|post|entry|story|body|text|prose)\b"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD_BREAK = re.compile(r"_|(?<=[a-z])(?=[A-Z0-9])")

# Numeric references this large are not valid code points, and can exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Elements nested deeper than this become siblings, as they do in browsers.
_MAX_DEPTH = 512


@dataclass(slots=True)
class Node:
    """An element, or a ``text`` block that inherits its element's role. Parents precede their children."""

    parent: int
    depth: int
    role: str
    furniture_hint: bool = False
    article_hint: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0

    @property
    def is_furniture(self) -> bool:
        return self.furniture_hint or self.role in _BOILERPLATE_ROLES


class _OpenElement(NamedTuple):
    tag: str
    node: int
    linked: bool
    unseen: bool
    block_level: int


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(-1, 0, "page")]
        self._stack = [_OpenElement("", 0, False, False, 0)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            parent = self._stack[-1].node
            element = self.nodes[parent]
            link_chars = min(self._link_chars, len(text))
            self.nodes.append(
                Node(
                    parent,
                    element.depth + 1,
                    element.role,
                    text=text,
                    chars=len(text),
                    link_chars=link_chars,
                )
            )
        self._pieces, self._link_chars = [], 0

    def _close_through(self, tag: str) -> None:
        while True:
            if self._stack[-1].tag in _ROLE_BY_TAG and not self._stack[-1].unseen:
                self.end_block()
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "hr":
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _ROLE_BY_TAG:
            while (
                block_tag := self._stack[self._stack[-1].block_level].tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_through(block_tag)
        top, attributes = self._stack[-1], dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_ignored = top.unseen or tag in _IGNORED_TAGS or is_hidden
        node = top.node
        level = (
            len(self._stack)
            if tag in _ROLE_BY_TAG or tag in _IGNORED_TAGS
            else top.block_level
        )
        if tag in _ROLE_BY_TAG and not is_ignored:
            self.end_block()
            node = self._add_element(tag, attributes, top.node)
        self._stack.append(
            _OpenElement(
                tag, node, top.linked or tag in ("a", "label"), is_ignored, level
            )
        )
        self._open_tags[tag] += 1

    def _add_element(
        self, tag: str, attributes: dict[str, str | None], parent: int
    ) -> int:
        if self.nodes[parent].depth >= _MAX_DEPTH:
            parent = self.nodes[parent].parent
        node = Node(parent, self.nodes[parent].depth + 1, _ROLE_BY_TAG[tag])
        if attributes:
            attr_values = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            words = _WORD_BREAK.sub(" ", attr_values).lower()
            node.furniture_hint = bool(_BOILERPLATE_HINT.search(words))
            node.article_hint = bool(_ARTICLE_HINT.search(words))
        self.nodes.append(node)
        return len(self.nodes) - 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close_through(tag)
        elif tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._pieces.append(data)
            self._link_chars += len(data) * self._stack[-1].linked

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on most such sections."""
        return self.parse_bogus_comment(start, report)


def parse_page(html: str) -> list[Node]:
    """Return nodes in document order, with subtree character counts. Unclosed elements are closed as in a browser."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", html))
    # Flush any buffered text, but skip a truncated tag or comment, which would not be rendered.
    if not re.match("<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    builder.end_block()
    for node in reversed(builder.nodes[1:]):
        builder.nodes[node.parent].chars += node.chars
        builder.nodes[node.parent].link_chars += node.link_chars
    return builder.nodes


def propagate_to_descendants(
    nodes: list[Node], initial_flags: list[bool]
) -> list[bool]:
    """Return whether each node or any of its ancestors is flagged."""
    flags = list(initial_flags)
    for i, node in enumerate(nodes[1:], 1):
        flags[i] = flags[i] or flags[node.parent]
    return flags


def _propagate_to_ancestors(nodes: list[Node], initial_flags: list[bool]) -> list[bool]:
    """Return whether each node or any of its descendants is flagged."""
    flags = list(initial_flags)
    for i in range(len(nodes) - 1, 0, -1):
        if flags[i]:
            flags[nodes[i].parent] = True
    return flags


def flag_boilerplate(nodes: list[Node]) -> list[bool]:
    """Flag subtrees marked up as boilerplate, ignoring the markup on wrappers with a title and most of the text."""
    has_title = _propagate_to_ancestors(nodes, [node.role == "title" for node in nodes])
    wraps_page = [
        flag and 2 * node.chars > nodes[0].chars
        for node, flag in zip(nodes, has_title, strict=True)
    ]
    return propagate_to_descendants(
        nodes,
        [
            node.is_furniture and not is_wrapper
            for node, is_wrapper in zip(nodes, wraps_page, strict=True)
        ],
    )


def _find_content_root(nodes: list[Node], boilerplate_flags: list[bool]) -> int:
    """Return the index of the element with the most non-link text in its child blocks, boosted if one is a title."""
    text_scores = [0.0] * len(nodes)
    weights = [1.0] * len(nodes)
    for node, is_boilerplate in zip(nodes, boilerplate_flags, strict=True):
        if node.text:
            container = max(0, nodes[node.parent].parent)
            text_scores[container] += (node.chars - node.link_chars) * (
                0.02 if is_boilerplate else 1
            )
            if node.role == "title" and not node.link_chars:
                weights[container] = 8.0
    return max(range(len(nodes)), key=lambda i: text_scores[i] * weights[i])


def extract_node_features(nodes: list[Node]) -> np.ndarray:
    """Build one feature row per node: markup, text statistics, and position relative to the title and content root."""
    boilerplate_flags = flag_boilerplate(nodes)
    in_article = propagate_to_descendants(
        nodes, [node.role == "article" for node in nodes]
    )
    in_header = propagate_to_descendants(
        nodes, [node.role == "header" for node in nodes]
    )
    content_root = _find_content_root(nodes, boilerplate_flags)
    has_article = any(in_article)
    is_content_root = [i == content_root for i in range(len(nodes))]
    in_content = propagate_to_descendants(nodes, is_content_root)
    has_content_root = _propagate_to_ancestors(nodes, is_content_root)
    has_title = _propagate_to_ancestors(nodes, [node.role == "title" for node in nodes])
    main_container = max(
        (i for i in range(content_root + 1) if has_content_root[i] and has_title[i]),
        default=content_root,
    )
    in_main_container = propagate_to_descendants(
        nodes, [i == main_container for i in range(len(nodes))]
    )
    # If a page marks up its boilerplate, the absence of such markup is also a signal.
    has_boilerplate = _propagate_to_ancestors(nodes, boilerplate_flags)
    boilerplate_free = [has_boilerplate[0] and not flag for flag in has_boilerplate]
    features = [
        (
            node.furniture_hint,
            node.article_hint,
            boilerplate_flags[i],
            in_article[i],
            has_article and not in_article[i],
            in_header[i] and not in_article[i],
            in_content[i],
            in_main_container[i] and main_container > 0,
            boilerplate_free[i] and in_content[i],
            boilerplate_free[i] and in_main_container[i] and main_container > 0,
            boilerplate_free[i] and in_article[i],
            has_boilerplate[i],
            has_content_root[i],
            has_title[i],
            i > content_root and not in_content[i],
            node.link_chars / max(1, node.chars),
            node.chars / max(1, nodes[0].chars),
            math.log1p(min(node.chars, 1000)) / 4,
            node.chars == 0,
            node.text.endswith((".", "!", "?")),
            "©" in node.text,
            bool(node.text),
        )
        for i, node in enumerate(nodes)
    ]
    one_hot_roles = np.eye(len(ROLES), dtype=np.float32)[
        [ROLES.index(node.role) for node in nodes]
    ]
    return np.hstack([np.array(features, np.float32), one_hot_roles])
