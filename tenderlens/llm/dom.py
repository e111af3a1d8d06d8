"""Parse HTML into flat node lists in a single linear pass that tolerates malformed markup.

A node is a page, a block element, an inline element with a cue, or a *run* of text between those.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from itertools import batched
from typing import NamedTuple

# Keywords in tag names, classes, IDs and roles that indicate an element's purpose.
CUE_WORDS = {
    "content": "article main content post entry story body text prose",
    "header": "header masthead banner topbar logo branding",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar toc skip",
    "aside": "aside sidebar complementary widget related recommended trending popular teaser rail",
    "footer": "footer contentinfo copyright colophon legal imprint",
    "notice": "cookie cookies consent gdpr notice alert dialog modal popup overlay disclaimer"
    " paywall",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion",
    "form": "form search login signup subscribe newsletter",
    "comments": "comment comments reply replies respond responses discussion feedback",
    "extras": "share sharing social tags byline meta",
}
CUE_BITS = {cue: 1 << bit for bit, cue in enumerate(CUE_WORDS)}

TAG_GROUPS = {
    "run": "#text",
    "page": "#page",
    "article": "article main",
    "paragraph": "p pre blockquote figcaption",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th",
    "furniture": "nav aside header footer",
}
TAG_BITS = {group: 1 << bit for bit, group in enumerate(TAG_GROUPS)}

# HTML element categories.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr picture q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_NON_NODE_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
}
_IMPLICIT_END_TAGS |= {"th": ("td", "th"), "tr": ("td", "th", "tr")}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:--!?>|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_CUE_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD_TO_CUE_BIT = {
    word: CUE_BITS[cue] for cue, words in CUE_WORDS.items() for word in words.split()
}
_TAG_TO_GROUP_BIT = {
    tag: TAG_BITS[group] for group, tags in TAG_GROUPS.items() for tag in tags.split()
}
_LONG_CUE_WORD = re.compile(
    "|".join(word for word in _WORD_TO_CUE_BIT if len(word) > 5)
)


class Node(NamedTuple):
    """A DOM node. `parent` is a list index; a page is its own parent. Only runs contain text."""

    parent: int
    tag: int
    cues: int = 0
    chars: int = 0
    link_chars: int = 0
    stops: int = 0


class _OpenElement(NamedTuple):
    name: str
    node: int
    block: str
    in_link: bool = False
    is_unread: bool = False


class Forest:
    """The nodes of multiple pages in document order, with each run's text keyed by node index.

    The first run of a block has a leading space. Text in scripts, styles, comments, controls and
    hidden elements is excluded.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.nodes: list[Node] = []
        self.runs: dict[int, str] = {}
        self._traits: dict[tuple[str, str], tuple[int, bool]] = {}
        for html in pages:
            self._read(html or "")

    def _read(self, html: str) -> None:
        self._stack, self._open_counts = [
            _OpenElement("#page", len(self.nodes), "#page")
        ], Counter()
        self._chunks, self._link_chars = [" "], 0
        self.nodes.append(Node(len(self.nodes), TAG_BITS["page"]))
        text, *parts = _MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(text)
        for _, closing_slash, tag, attributes, text in batched(parts, 5):
            if tag and (tag := tag.lower()) in ("br", "hr"):
                self._chunks.append(" ")
            elif closing_slash:
                self._close(tag)
            elif tag and tag not in _NON_NODE_TAGS:
                self._open(tag, attributes)
            if text:
                self._add_text(text)
        self._end_run()

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_unread:
            self._chunks.append(unescape(text))
            if element.in_link:
                self._link_chars += len(self._chunks[-1].strip())

    def _open(self, tag: str, attributes: str) -> None:
        if (tag, attributes) not in self._traits:
            self._traits[tag, attributes] = _traits(tag, attributes)
        cues, is_skipped = self._traits[tag, attributes]
        is_block = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        while is_block and self._stack[-1].block in (
            "p",
            *_IMPLICIT_END_TAGS.get(tag, ()),
        ):
            self._close(self._stack[-1].block)
        _, node_idx, block_tag, in_link, parent_skipped = self._stack[-1]
        if is_block or cues > CUE_BITS["content"]:
            self._end_run(is_block)
            self.nodes.append(Node(node_idx, _TAG_TO_GROUP_BIT.get(tag, 0), cues))
            node_idx = len(self.nodes) - 1
        block_tag = block_tag if tag in _INLINE_TAGS else tag
        self._stack.append(
            _OpenElement(
                tag,
                node_idx,
                block_tag,
                in_link or tag == "a",
                parent_skipped or is_skipped,
            )
        )
        self._open_counts[tag] += 1
        if attributes.endswith("/") and (tag == "svg" or parent_skipped):
            self._close(tag)

    def _close(self, tag: str) -> None:
        if not self._open_counts[tag]:
            self._chunks += [" "] * (tag == "p")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node_idx, *_ = self._stack[-1]
            if node_idx != self._stack[-2].node:
                self._end_run(
                    closed_tag not in _INLINE_TAGS and closed_tag not in _SKIPPED_TAGS
                )
            self._stack.pop()
            self._open_counts[closed_tag] -= 1

    def _end_run(self, ends_block: bool = True) -> None:
        text = "".join(self._chunks)
        if char_count := len(text.strip()):
            parent_idx = self._stack[-1].node
            punctuation_count = text.count(".") + text.count(",")
            self.runs[len(self.nodes)] = text
            self.nodes.append(
                Node(
                    parent_idx,
                    TAG_BITS["run"],
                    0,
                    char_count,
                    self._link_chars,
                    punctuation_count,
                )
            )
            text = ""
        self._chunks, self._link_chars = [" " if ends_block else text[:1]], 0


def _traits(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's cue bitmask and whether its text should be skipped."""
    attr_values = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    cue_text = " ".join([tag, *(attr_values.get(key, "") for key in _CUE_ATTRIBUTES)])
    words = [
        *map(str.lower, _NAME_WORD.findall(cue_text)),
        *_LONG_CUE_WORD.findall(cue_text.lower()),
    ]
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE.search(attr_values.get("style", ""))
    )
    return (
        sum({_WORD_TO_CUE_BIT.get(word, 0) for word in words}),
        is_hidden or tag in _SKIPPED_TAGS,
    )
