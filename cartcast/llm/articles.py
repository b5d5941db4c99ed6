"""Identify which slots of a wrapper contain the article content.

Aligning a site's pages reveals what a single page cannot: which text is constant across pages and therefore template
text, which parts are repeated records, and where the main content usually is, even if one page's comments are longer
than its article. Element names supply hints that alignment cannot, such as that a variable text block is an advert.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import takewhile

from cartcast.llm.markup import HIDDEN
from cartcast.llm.wrappers import GROUP, LINK, TEXT, Pattern

# Tags, and words in class names, ids and roles, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense adslot advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs"
    " complementary consent contentinfo cookie cookies copyright crumbs dialog foot footer gdpr login masthead menu"
    " menubar modal nav navbar navigation newsletter notice overlay pager pagination paywall popular popup promo"
    " promotion rail recommended related search share sharing side sidebar signup social sponsor sponsored subscribe"
    " subscription tags toolbar topbar trending widget widgets".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_HEADER_WORDS = frozenset(["header", "head"])
_TITLE_WORDS = frozenset(["headline", "title"])
_ARTICLE_WORDS = frozenset("article body content entry main post story".split())
# Prefixes of modifier names such as "has-sidebar", which describe an element without identifying its role.
_QUALIFIER = re.compile(r"(?:has|is|no|with|without|tag|category)[-_]")
# Tags that make up the text itself, as opposed to its container.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_TAGS = _HEADINGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tr ul".split()
)

# Minimum number and fraction of pages a slot must appear on before its constant text is treated as template text.
_TEMPLATE_PAGES, _TEMPLATE_SHARE = 3, 0.2
# Score multiplier for each container signal: an article-like name, following the title, and not being a record.
_EVIDENCE = 4

# Hashes computed over a page's text blocks in a slot. "story" is the hash of the page's longest block.
HASH_FIELDS = ("first", "last", "whole", "story")


def _tag(element: Pattern) -> str:
    return element.label.partition(".")[0]


def _words(element: Pattern) -> set[str]:
    names = (name for name in element.label.split(".") if not _QUALIFIER.match(name))
    return {word for name in names for word in re.split("[-_]+", name)}


class _Slot:
    """A wrapper slot with its ancestor elements and groups (outermost first) and content statistics across pages."""

    def __init__(
        self, pattern: Pattern, ancestors: Sequence[Pattern], total_pages: int
    ):
        self.pattern, self.around = pattern, ancestors
        self.elements = [node for node in ancestors if node.label != GROUP]
        self.tags = {_tag(element) for element in self.elements}
        num_pages = sum(fill["pages"] for fill in pattern.fills)
        self.share = num_pages / total_pages
        hashes = {
            name: {value for fill in pattern.fills for value in fill[name]}
            for name in HASH_FIELDS
        }
        has_support = (
            num_pages >= _TEMPLATE_PAGES
            and self.share >= _TEMPLATE_SHARE
            and len(hashes["story"]) > 1
        )
        self.fixed = {
            name for name, values in hashes.items() if has_support and len(values) == 1
        }
        is_prose = pattern.label == TEXT and "whole" not in self.fixed
        self.prose = sum(fill["chars"] for fill in pattern.fills) if is_prose else 0

    def place(self) -> Pattern:
        """Return the slot's container: the innermost ancestor that is not just a paragraph, list item or cell."""
        skip_flags = (
            _tag(node) in _TEXT_TAGS or node.repeated and len(node.parts) == 1
            for node in self.elements
        )
        return [
            element for element, skip in zip(self.elements, skip_flags) if not skip
        ][-1]

    def way_in(self) -> list[Pattern]:
        """Return the element path from the page root to the slot's container."""
        return self.elements[: self.elements.index(self.place()) + 1]

    def inside(self, element: Pattern) -> Sequence[Pattern]:
        """Return the slot's ancestor elements and groups that are nested within ``element``."""
        return self.around[self.around.index(element) + 1 :]


def _slots(
    pattern: Pattern, total_pages: int, ancestors: Sequence[Pattern] = ()
) -> Iterator[_Slot]:
    if pattern.label in (TEXT, LINK):
        yield _Slot(pattern, ancestors, total_pages)
    for child in pattern.parts:
        yield from _slots(child, total_pages, (*ancestors, pattern))


def _is_record(element: Pattern) -> bool:
    """Return whether the element looks like a comment or teaser: repeated, with fields, and not a text section."""
    if (
        not element.repeated
        or len(element.parts) < 2
        or _tag(element) in {"section", *_TEXT_TAGS}
    ):
        return False
    has_fields = any(child.label not in {GROUP, *_TEXT_TAGS} for child in element.parts)
    return has_fields and not any(_tag(child) in _HEADINGS for child in element.parts)


def _drop_boilerplate_slots(slots: Sequence[_Slot]) -> list[_Slot]:
    """Drop slots in boilerplate elements, unless one wraps the article and most of the prose (e.g. a page-wide form).

    Within a header only the ``h1`` is kept, since it may be the article title.
    """
    words = {
        element: _words(element)
        for element in {element for slot in slots for element in slot.elements}
    }
    excluded = {
        element
        for element, names in words.items()
        if names & _COMMENT_WORDS or HIDDEN in element.label.split(".")
    }
    slots = [slot for slot in slots if excluded.isdisjoint(slot.elements)]
    scores, content_nodes = Counter(), set()
    for slot in slots:
        scores.update(
            dict.fromkeys(
                slot.elements,
                slot.prose / _EVIDENCE ** any(map(_is_record, slot.elements)),
            )
        )
        depths = (
            i
            for i, element in enumerate(slot.elements, 1)
            if _tag(element) in ("h1", "main", "article")
        )
        content_nodes.update(slot.elements[: max(depths, default=0)])

    def is_boilerplate(element: Pattern, slot: _Slot) -> bool:
        if (element in content_nodes or words[element] & _ARTICLE_WORDS) and 2 * scores[
            element
        ] > scores[slot.elements[0]]:
            return False
        in_header = words[element] & _HEADER_WORDS and "h1" not in slot.tags
        return bool(
            in_header
            or _tag(element) in _BOILERPLATE_TAGS
            or words[element] & _BOILERPLATE_WORDS
        )

    return [
        slot
        for slot in slots
        if not any(is_boilerplate(element, slot) for element in slot.elements)
    ]


def _find_body_slot(slots: Sequence[_Slot]) -> _Slot:
    """Return the first prose slot of the container that scores highest as the article body."""
    char_counts = Counter()
    first_slots = {}
    after_title = False
    titled_containers = set()
    for slot in slots:
        if slot.prose:
            char_counts[slot.place()] += slot.prose
            first_slots.setdefault(slot.place(), slot)
            if after_title or "h1" in slot.tags:
                titled_containers.add(slot.place())
            after_title = "h1" in slot.tags

    def score_container(container: Pattern) -> int:
        path = first_slots[container].way_in()
        tags = set(map(_tag, path))
        has_keyword = any(_words(node) & _ARTICLE_WORDS for node in path)
        signals = (
            "article" in tags,
            has_keyword,
            container in titled_containers,
            not any(node.repeated for node in path),
        )
        return char_counts[container] * _EVIDENCE ** sum(signals)

    return first_slots[max(char_counts, key=score_container)]


def _select_intro_slots(
    preceding: Sequence[_Slot], body_path: Sequence[Pattern]
) -> list[_Slot]:
    """Return the title and the paragraphs after it from the slots preceding a body that has no title of its own."""

    def is_title(slot: _Slot) -> bool:
        is_near_body = len(slot.elements) <= 2 or slot.elements[1] in body_path
        if "h1" in slot.tags:
            # A heading in the page-level header is the site name.
            return is_near_body or "header" not in slot.tags
        is_heading = slot.tags & _HEADINGS or _words(slot.elements[-1]) & _TITLE_WORDS
        return bool(is_heading) and is_near_body and slot is preceding[-1]

    title_idx = max(
        (i for i, slot in enumerate(preceding) if is_title(slot)),
        default=len(preceding),
    )
    return [
        slot
        for slot in preceding[title_idx:]
        if slot is preceding[title_idx] or slot.prose and slot.tags & {"p", *_HEADINGS}
    ]


def _select_article_slots(slots: Sequence[_Slot]) -> list[_Slot]:
    """Return the slots from the title to the end of the body, or those of the enclosing ``article`` element."""
    body = _find_body_slot(slots)
    body_path = body.way_in()
    articles = [node for node in body_path if _tag(node) == "article"]
    root = (
        articles[-1]
        if articles
        else next((node for node in body_path if node.repeated), body_path[-1])
    )
    # After an interruption, the body may continue in later elements with the same label path.
    labels = [node.label for node in body_path]

    def is_continuation(slot: _Slot) -> bool:
        return (
            labels[-1] not in ("div", "td")
            and [node.label for node in slot.elements[: len(labels)]] == labels
        )

    indices = [
        i
        for i, slot in enumerate(slots)
        if root in slot.around or not articles and is_continuation(slot)
    ]
    body_indices = [i for i in indices if slots[i].place() is body.place()]
    if len(body_path) == 1:
        # The body's only container is the page root, so limit the range to the body's own paragraphs.
        indices = range(body_indices[0], body_indices[-1] + 1)

    def is_trailing_record(i: int) -> bool:
        inner_path = slots[i].inside(root) if root in slots[i].around else ()
        ungrouped = takewhile(lambda node: node.label != GROUP, inner_path)
        return i > body_indices[-1] and any(
            _tag(node) == "article" or _is_record(node) for node in ungrouped
        )

    selected = [slots[i] for i in indices if not is_trailing_record(i)]
    return (
        selected
        if any("h1" in slot.tags for slot in selected)
        else _select_intro_slots(slots[: indices[0]], body_path) + selected
    )


def build_article_block_masks(
    wrapper: Pattern, total_pages: int
) -> dict[Pattern, list[bool]]:
    """Return a mask per article slot saying which blocks to keep, by position: ``[middle, first, last, only]``.

    A slot's fills are summaries computed over ``total_pages`` pages. Each holds a page count (``pages``), a character
    count (``chars``), and the minimum and maximum hash for every name in ``HASH_FIELDS``.
    """
    slots = [
        slot
        for slot in _drop_boilerplate_slots(list(_slots(wrapper, total_pages)))
        if "whole" not in slot.fixed
    ]
    if not any(slot.prose for slot in slots):
        return {}
    masks = {}
    for slot in _select_article_slots(slots):
        is_menu = (
            slot.pattern.label == LINK
            and slot.share >= 0.5
            and not slot.tags & {"p", *_HEADINGS}
        )
        keep_first = "first" not in slot.fixed
        keep_last = "last" not in slot.fixed
        if not is_menu:
            masks[slot.pattern] = [
                True,
                keep_first,
                keep_last,
                keep_first and keep_last,
            ]
    return masks
