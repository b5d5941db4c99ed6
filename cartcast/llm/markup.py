"""Parse a page's HTML into text blocks and the structure of block elements that contain them.

Malformed markup is handled much as browsers handle it: paragraphs, list items and cells are closed implicitly,
unmatched end tags are ignored, and any elements still open are closed at the end of the input.
"""

import html
import re
from collections import Counter

from cartcast.llm.wrappers import LINK, TEXT, Pattern, collapse_repeats

# Block-level containers, elements that only end a text block, and elements treated as having no end tag.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset(["br", "hr"])
_VOID_TAGS = frozenset(
    "area base body col embed html img input link meta param source track wbr".split()
)
# Inline elements whose text is skipped: controls, graphics and fallback content.
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search for them.
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_RAW_TEXT = rf"(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*+>|\Z)"
_COMMENT = r"!--(?:-?>|.*?(?:-->|\Z))"
_MARKUP = re.compile(
    rf"<(?:{_RAW_TEXT}|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|{_COMMENT}|[!?/][^>]*+>?)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME = re.compile(r"[a-z]+(?:[-_]+[a-z]+)*")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_IGNORED_NAME = re.compile(
    r"\.(?:hidden|ads?|advert\w*|adsbygoogle|sponsored|sr-only|visually-hidden)(?:\.|$)"
)
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")

HIDDEN = "hidden"
# Elements nested deeper than this still end text blocks, but are flattened into their parent.
_MAX_DEPTH = 48
# A block is classified as a link rather than body text when at least this fraction of its characters is link text.
_LINK_DENSITY_THRESHOLD = 0.7


def build_element_label(tag: str, attributes: str) -> str:
    """Join the tag and its class, role and id names with dots, stripping digits from the names and flagging ``hidden``."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    # Skip heading ids, which are generated from the heading text.
    label_attrs = (
        ("class", "role", "itemprop")
        if tag[1:].isdigit()
        else ("class", "role", "itemprop", "id")
    )
    normalized = _CAMEL_CASE_BOUNDARY.sub(
        "-", " ".join(attrs.get(name, "") for name in label_attrs)
    ).lower()
    names = {"x".join(_NAME.findall(word)) for word in normalized.split()} - {""}
    if (
        HIDDEN in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        names.add(HIDDEN)
    return ".".join([tag, *sorted(names)])


class _PageParser:
    """Consumes a page's text and tags in document order. Elements without text produce no pattern."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self._open: list[tuple[str, str, list[Pattern]]] = [("", "page", [])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        # Stack depths at which the current link and the current ignored element started, or 0 if there is none.
        self._link_depth = self._mute_depth = 0
        self._mute_tag, self._mute_count = "", 0

    def text(self, data: str) -> None:
        if not self._mute_depth:
            self._pieces.append(
                html.unescape(_LONG_NUMBER.sub(r"&#\1", data)) if "&" in data else data
            )
            if self._link_depth:
                self._linked += len(self._pieces[-1].strip()) + 1

    def _end_block(self) -> None:
        if self._pieces:
            if block := " ".join("".join(self._pieces).split()):
                slot = Pattern(
                    LINK
                    if self._linked >= _LINK_DENSITY_THRESHOLD * len(block)
                    else TEXT
                )
                slot.fills.append(len(self.blocks))
                self._open[-1][2].append(slot)
                self.blocks.append(block)
            self._pieces, self._linked = [], 0

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, label, children = self._open.pop()
            self._open_tags[tag] -= 1
            if children and children is not self._open[-1][2]:
                self._open[-1][2].append(
                    Pattern(
                        label,
                        collapse_repeats(children) if len(children) > 1 else children,
                    )
                )
        if depth < self._link_depth:
            self._link_depth = 0
        if depth < self._mute_depth:
            self._mute_depth = 0

    def _close_implied(self, tag: str) -> None:
        if self._open[-1][0] == "p":
            self._close_to(len(self._open) - 1)
        if tag in _IMPLIED_ENDS:
            tags_to_close, scope_tags = _IMPLIED_ENDS[tag]
            for depth in range(len(self._open) - 1, 0, -1)[:_MAX_DEPTH]:
                if self._open[depth][0] in scope_tags:
                    break
                if self._open[depth][0] in tags_to_close:
                    self._close_to(depth)
                    break

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            self._close_implied(tag)
            children = [] if len(self._open) < _MAX_DEPTH else self._open[-1][2]
            self._open.append(
                (
                    tag,
                    build_element_label(tag, attributes) if attributes else tag,
                    children,
                )
            )
            self._open_tags[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif self._mute_depth:
            self._mute_count += tag == self._mute_tag
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if (
                tag in _IGNORED_TAGS
                or attributes
                and _IGNORED_NAME.search(build_element_label(tag, attributes))
            ):
                self._mute_depth, self._mute_tag, self._mute_count = (
                    len(self._open),
                    tag,
                    1,
                )

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                self._close_to(
                    next(
                        depth
                        for depth in reversed(range(len(self._open)))
                        if self._open[depth][0] == tag
                    )
                )
        elif self._mute_depth and tag == self._mute_tag:
            self._mute_count -= 1
            if not self._mute_count:
                self._mute_depth = 0
        elif tag == "a":
            self._link_depth = 0

    def finish(self) -> Pattern:
        self._end_block()
        self._close_to(1)
        _, label, children = self._open[0]
        return Pattern(label, collapse_repeats(children))


def parse_page(source: str) -> tuple[Pattern, list[str]]:
    """Return a page's structural pattern and its decoded text blocks. Each slot holds the indices of its blocks."""
    parser, (leading_text, *tokens) = _PageParser(), _MARKUP.split(source)
    parser.text(leading_text)
    for closing_slash, tag, attributes, trailing_text in zip(
        *(tokens[group::5] for group in range(1, 5))
    ):
        if closing_slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if trailing_text:
            parser.text(trailing_text)
    return parser.finish(), parser.blocks
