"""Parse possibly malformed HTML into text blocks, each associated with a tag path."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache

# Elements whose contents are never markup or readable text.
_RAW_TAGS = "script|style|title|textarea|noscript|noframes|iframe"

# Separators and page-level wrappers, which only end the current text block.
_BREAK_TAGS = frozenset("html head body hr".split())

# Elements without contents.
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta param source track wbr".split()
)

# Block-level elements. All others are treated as inline.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block-level element also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    **dict.fromkeys(_HEADINGS, _HEADINGS),
}

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)
# For inline elements, only these keywords indicate boilerplate.
_INLINE_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement promo sponsored".split()
)
# Classes with these prefixes describe the layout or topic rather than the element itself.
_DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
# Elements that can wrap an article regardless of class or id, and tag pairs that identify a page-level form.
_WRAPPER_TAGS = frozenset("article div form header section".split())
_PAGE_FORMS = {("form", "article"), ("form", "h1")}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_TOKEN = re.compile(
    rf"""([^<]++|<(?![a-z!?/]))
    |<!--(?:-?>|.*?(?:-->|\Z))
    |<({_RAW_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\2(?=[\s/>])[^>]*+>?|\Z))
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |<[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Up to this depth, divs without a class or id are layout containers, so each gets its own path.
_LAYOUT_DEPTH = 2


@dataclass(eq=False, slots=True)
class TagPath:
    """The elements of a page that share the same sequence of tags and classes from the root."""

    tag: str
    parent: TagPath | None = field(repr=False)
    is_furniture: bool = False
    n_elements: int = 0


@dataclass(slots=True)
class TextBlock:
    """A block of unescaped, whitespace-collapsed text and its number of characters inside links."""

    path: TagPath
    text: str
    n_linked: int


def parse_page(markup: str) -> tuple[list[TagPath], list[TextBlock]]:
    """Return a page's tag paths (root first, parents before children) and its text blocks in document order."""
    parser = _PageParser()
    for match in _TOKEN.finditer(markup):
        text, _, is_end_tag, tag, attributes = match.groups()
        if text:
            parser.add_text(html.unescape(text))
        elif is_end_tag:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.end_block()
    return list(parser.paths.values()), parser.blocks


class _PageParser:
    def __init__(self) -> None:
        root = TagPath("", None, n_elements=1)
        self.paths: dict[tuple, TagPath] = {(): root}
        self.blocks: list[TextBlock] = []
        self._open, self._n_open = [root], Counter()
        # Open boilerplate elements that may still be reclassified as article wrappers.
        self._suspects: list[TagPath] = []
        self._has_headline = False
        self._pieces: list[str] = []
        self._in_link, self._n_linked = False, 0
        # Depth of the open inline boilerplate element, or 0. Its text is skipped without ending the block.
        self._muted_depth = 0

    def add_text(self, text: str) -> None:
        if not self._muted_depth:
            self._pieces.append(text)
            self._n_linked += len(text.strip()) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.end_block()
        elif tag in _VOID_TAGS:
            self.add_text(" " if tag == "br" else "")
        elif tag in _BLOCK_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._leave()
            self.end_block()
            self._enter(tag, *_classify_element(tag, attributes))
        elif not attributes.endswith("/") and (
            self._muted_depth or _classify_element(tag, attributes)[1]
        ):
            self._enter(tag, "", True)
            self._muted_depth = self._muted_depth or len(self._open)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._leave() != tag:
                pass
        elif tag in ("p", "br"):
            self.add_text(" ")
        self._in_link = self._in_link and tag != "a" and tag not in _BLOCK_TAGS

    def end_block(self) -> None:
        if self._pieces and not self._muted_depth:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    TextBlock(self._open[-1], text, min(self._n_linked, len(text)))
                )
            self._pieces, self._n_linked = [], 0

    def _enter(self, tag: str, name: str, is_boilerplate: bool) -> None:
        parent = self._open[-1]
        is_layout_div = tag == "div" and not name and len(self._open) <= _LAYOUT_DEPTH
        self._clear_wrappers(tag)
        key = (parent, tag, len(self.paths) if is_layout_div else name, is_boilerplate)
        path = self.paths.get(key) or self.paths.setdefault(
            key, TagPath(tag, parent, is_boilerplate)
        )
        path.n_elements += 1
        self._open.append(path)
        self._n_open[tag] += 1
        if path.is_furniture and tag in _WRAPPER_TAGS:
            self._suspects.append(path)

    def _clear_wrappers(self, tag: str) -> None:
        """Clear the boilerplate flag on wrappers that contain the main element or the first article headline."""
        is_headline = (
            tag == "h1"
            and not self._has_headline
            and bool(self._n_open["article"] or self._n_open["main"])
        )
        self._has_headline |= is_headline
        while self._suspects and (
            tag == "main" or is_headline or (self._suspects[-1].tag, tag) in _PAGE_FORMS
        ):
            self._suspects.pop().is_furniture = False

    def _leave(self) -> str:
        self.end_block()
        if len(self._open) == self._muted_depth:
            self._muted_depth = 0
        path = self._open.pop()
        if self._suspects and self._suspects[-1] is path:
            self._suspects.pop()
        self._n_open[path.tag] -= 1
        return path.tag


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name in a path (its class, falling back to its id) and whether it is boilerplate."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    words = re.findall(
        "[a-z]+",
        " ".join(
            label for label in labels if not label.startswith(_DESCRIPTIVE_PREFIXES)
        ),
    )
    has_boilerplate_word = not (
        _BOILERPLATE_WORDS if tag in _BLOCK_TAGS else _INLINE_BOILERPLATE_WORDS
    ).isdisjoint(words)
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    name = attrs.get("class") or attrs.get("id", "").rstrip("0123456789")
    return name, tag in _BOILERPLATE_TAGS or is_hidden or (
        has_boilerplate_word and tag != "main"
    )
