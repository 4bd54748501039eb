"""A lenient HTML parser that extracts a page's elements and groups its text into blocks."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tag names grouped by their role in the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
NO_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object select svg template video".split()
)
RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in ("noembed", "noframes", "script", "style", "textarea", "title")
}
FRAME_TAGS = frozenset({"html", "head", "body"})

# Maps a start tag to (open tags it implicitly closes, ancestor tags that stop the search).
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

# Matches a tag, comment or declaration. Each may run to the end of a truncated page, so a match
# never fails once started and parsing takes linear time.
MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*>?",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([^\s/=]+)\s*(?:=\s*("[^"]*"|'[^']*'|\S*))?""")
OVERSIZED_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``box`` is its nearest block-level ancestor, or itself if it is a block."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    box: "Element | None" = None
    invisible: bool = False
    linked: bool = False


class TextNode(NamedTuple):
    """Text directly inside an element. Nodes with the same ``block`` form one block of text."""

    block: int
    element: Element
    characters: str


class ParsedPage:
    """A page parsed into ``elements`` (parents first) and visible ``texts`` (in document order).

    Unclosed and unmatched tags are handled without recursion, so nesting depth is unlimited.
    """

    def __init__(self, html: str):
        root = Element("body", {})
        root.box = root
        self.elements = [root]
        self.texts: list[TextNode] = []
        self._open = [root]
        self._open_tags = Counter()
        self._block = 0
        self._read(html)

    def _read(self, html: str) -> None:
        position = 0
        while markup := MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            closing_slash, name, attrs = markup.groups("")
            tag, position = name.lower(), markup.end()
            if closing_slash:
                self._end(HEADING_TAGS if tag in HEADING_TAGS else {tag})
            elif tag in RAW_TEXT_ENDS and not attrs.endswith("/"):
                position = RAW_TEXT_ENDS[tag].search(html, position).start()
            elif tag:
                self._start(
                    tag,
                    {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attrs)},
                )
                if attrs.endswith("/") and tag != "a":
                    self._end({tag})
        self._add_text(html[position:])

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].invisible:
            self._end({"p"})
            self._block += 1
        if tag in IMPLIED_ENDS:
            self._end(*IMPLIED_ENDS[tag])
        if tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or tag in FRAME_TAGS:
            return
        parent = self._open[-1]
        element = Element(tag, attributes, parent)
        element.box = element if tag in BLOCK_TAGS else parent.box
        element.invisible = (
            parent.invisible or tag in NO_TEXT_TAGS or _is_hidden(attributes)
        )
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].invisible:
            self.texts.append(
                TextNode(self._block, self._open[-1], _decode_char_references(text))
            )

    def _end(self, tags: Collection[str], scope_tags: Collection[str] = ()) -> None:
        """Close the innermost in-scope element matching ``tags``, and its open descendants."""
        if not any(self._open_tags.get(tag) for tag in tags):
            return
        nearest = next(
            e for e in reversed(self._open) if e.tag in tags or e.tag in scope_tags
        )
        while nearest.tag in tags:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            self._block += closed.tag in BLOCK_TAGS and not closed.invisible
            if closed is nearest:
                break


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    hidden_by_style = "display:none" in style or "visibility:hidden" in style
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _decode_char_references(text: str) -> str:
    """Decode character references, replacing any that could exceed Python's int parsing limit."""
    return unescape(OVERSIZED_CHAR_REFERENCE.sub("\ufffd", text))
