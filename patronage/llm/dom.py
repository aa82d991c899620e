"""Parse the block structure of web pages into arrays with one entry per node.

A page's nodes are its root, its block elements, and a leaf for each span of text between their tags. Inline markup
is flattened into the text. The parser accepts malformed HTML: unclosed elements end with their parent, and
unmatched end tags are ignored.
"""

import html
import re
from collections import Counter
from collections.abc import Iterable
from enum import IntEnum

import numpy as np

TEXT_NODE = "#text"

_INLINE_TAGS = {
    *"""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr picture q rt ruby s samp small
    span strike strong sub sup time tt u var html head body""".split()
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_CONTROL_TAGS = {"button", "label"}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|select|noscript|iframe|template|svg)(?=[\s>])(?![^<>]*/>).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-]) | class\s*=\s*["'](?:[\w\s-]*\s)?hidden(?![\w-])
    | aria-hidden\s*=\s*.?true | display\s*:\s*none | visibility\s*:\s*hidden""",
    re.VERBOSE,
)

# Keywords in class, id and role attributes that commonly indicate main content or boilerplate.
_CONTENT_NAME_PATTERN = re.compile(
    r"\b(?:article|content|main|post|entry|story|body|text|prose|lead)\b"
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""\b(?:ads?|side|foot|tags|meta|top|bottom|rail|cta)\b
    | \b(?:advert|adsense|banner|sponsor|promo|nav|menu|breadcrumb|crumb|pager|pagination|masthead|topbar|toolbar|header
    |footer|contentinfo|copyright|legal|sidebar|aside|complementary|widget|related|recommend|popular|trending|teaser
    |share|sharing|social|newsletter|subscri|signup|login|search|cookie|consent|gdpr|notice|alert|dialog|modal|popup
    |comment(?!ary)|repl(?:y|ies)|respon(?:d|ses?\b)|discussion|disqus|feedback|byline)""",
    re.VERBOSE,
)


class AttributeHint(IntEnum):
    """The role suggested by an element's attributes. ``FURNITURE`` denotes boilerplate."""

    NONE, CONTENT, FURNITURE, BOTH, HIDDEN = range(5)


class DomForest:
    """The nodes of a batch of pages in document order. The subtree of node ``i`` spans indices ``[i, ends[i])``.

    A root is its own parent. ``texts`` holds the text of each leaf, and leaves in the same block share an id in
    ``blocks``. Elements with the same tag and class, id, role and itemprop tokens share a signature id in ``looks``.
    """

    def __init__(self, pages: Iterable[str]):
        self.tags: list[str] = []
        self.texts: dict[int, str] = {}
        self._rows: list[list[int]] = []
        self._described: dict[tuple[str, str], tuple[int, int]] = {}
        self._looks: dict[tuple[str, str], int] = {}
        for page_id, markup in enumerate(pages):
            self._read(page_id, markup)
        columns = np.array(self._rows, np.int64).T
        self.ends, self.pages, self.parents, self.depths, self.cues, self.looks = (
            columns[:6]
        )
        self.blocks, self.chars, self.link_chars = columns[6:]

    def has_tag(self, *tags: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given tags."""
        return np.fromiter(map(set(tags).__contains__, self.tags), bool, len(self.tags))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def enclosing(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, that are selected by ``mask``."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def lines(self, mask: np.ndarray) -> list[dict[int, str]]:
        """Return, for each page, the whitespace-normalised text of the selected leaves, keyed by block id."""
        pages: list[dict[int, list[str]]] = [{} for _ in range(self.pages[-1] + 1)]
        for leaf in np.flatnonzero(mask & self.has_tag(TEXT_NODE)).tolist():
            pages[self.pages[leaf]].setdefault(self.blocks[leaf], []).append(
                self.texts[leaf]
            )
        return [
            {
                block: line
                for block in page
                if (line := " ".join("".join(page[block]).split()))
            }
            for page in pages
        ]

    def _read(self, page_id: int, markup: str) -> None:
        rows, tags = self._rows, self.tags
        stack, open_tags, text_parts = [], Counter(), []
        block = link_chars = link_depth = 0

        def add_node(
            tag: str,
            hint: int = 0,
            signature: int = -1,
            chars: int = 0,
            linked_chars: int = 0,
        ) -> int:
            node = len(rows)
            rows.append(
                [
                    node + 1,
                    page_id,
                    stack[-1][0] if stack else node,
                    len(stack),
                    hint,
                    signature,
                    block,
                    chars,
                    linked_chars,
                ]
            )
            tags.append(tag)
            return node

        def flush_text(ends_block: bool) -> None:
            nonlocal block, link_chars
            if text_parts:
                text = "".join(text_parts)
                if (chars := len(text.strip())) or not ends_block:
                    self.texts[
                        add_node(
                            TEXT_NODE, chars=chars, linked_chars=min(link_chars, chars)
                        )
                    ] = text
                text_parts.clear()
            block, link_chars = block + ends_block, 0

        def close_element() -> str:
            nonlocal link_depth
            flush_text(stack[-1][1])
            node, _ = stack.pop()
            rows[node][0] = len(rows)
            open_tags[tags[node]] -= 1
            link_depth *= link_depth <= len(stack)
            return tags[node]

        stack.append((add_node("html"), True))
        tokens = [*_MARKUP_PATTERN.split(markup), None, None, None, None]
        for text, closing, tag, attributes in zip(
            tokens[0::5], tokens[2::5], tokens[3::5], tokens[4::5], strict=True
        ):
            if text:
                text_parts.append(html.unescape(text))
                link_chars += len(text_parts[-1]) if link_depth else 0
            if not tag:
                continue
            tag = tag.lower()
            if tag == "a":
                link_depth = len(stack) if "href" in attributes.lower() else 0
            if tag in _VOID_TAGS:
                text_parts.append(" " * (tag == "br"))
                if tag == "hr":
                    flush_text(True)
            elif closing:
                while open_tags[tag] and tag != "html" and close_element() != tag:
                    pass
            else:
                hint, signature = self._describe(tag, attributes)
                is_block = tag not in _INLINE_TAGS and tag not in _CONTROL_TAGS
                while is_block and (
                    tags[stack[-1][0]] == "p"
                    or tags[stack[-1][0]] in _IMPLIED_END_TAGS.get(tag, ())
                ):
                    close_element()
                if tag not in _INLINE_TAGS or hint == AttributeHint.HIDDEN:
                    flush_text(is_block)
                    stack.append((add_node(tag, hint, signature), is_block))
                    open_tags[tag] += 1
        while stack:
            close_element()

    def _describe(self, tag: str, attributes: str) -> tuple[int, int]:
        if (tag, attributes) not in self._described:
            names = " ".join(
                re.findall(
                    "[A-Z]?[a-z]+|[A-Z]+",
                    " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)),
                )
            ).lower()
            filtered_names = re.sub(r"\b(?:has|with|no) \w+", "", names)
            hint = AttributeHint.CONTENT * bool(
                _CONTENT_NAME_PATTERN.search(filtered_names)
            ) + AttributeHint.FURNITURE * bool(
                _BOILERPLATE_NAME_PATTERN.search(filtered_names)
            )
            signature = self._looks.setdefault((tag, names), len(self._looks))
            self._described[tag, attributes] = (
                int(
                    AttributeHint.HIDDEN if _HIDDEN_PATTERN.search(attributes) else hint
                ),
                signature,
            )
        return self._described[tag, attributes]
