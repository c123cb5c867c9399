"""Parse a web page into a tree of block elements and text nodes, tolerating malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

# Node kinds. Containers and cells may hold an article; blocks, lists and headings are parts of one. FURNITURE marks
# boilerplate, and CALL_FOR_COMMENTS marks the heading of a comment section.
(
    TEXT,
    BLOCK,
    LIST,
    HEADING,
    CALL_FOR_COMMENTS,
    HEADLINE,
    CELL,
    CONTAINER,
    ARTICLE,
    FURNITURE,
) = range(10)

# Node kind for each tag, based on its role in the HTML standard.
_TAG_KINDS = {
    **dict.fromkeys(
        "address blockquote caption dd details dl dt fieldset figcaption figure".split(),
        BLOCK,
    ),
    **dict.fromkeys("hgroup li p pre summary th thead tfoot".split(), BLOCK),
    **dict.fromkeys("ol ul".split(), LIST),
    **dict.fromkeys("h2 h3 h4 h5 h6".split(), HEADING),
    **dict.fromkeys("table tbody td tr".split(), CELL),
    **dict.fromkeys("center div main section".split(), CONTAINER),
    **dict.fromkeys("aside dialog footer form header menu nav".split(), FURNITURE),
    "article": ARTICLE,
    "h1": HEADLINE,
}
# Tags that a class, id or role can mark as boilerplate. On others, such as headings and rows, these describe the topic.
_CONTAINER_TAGS = frozenset(
    "article center div dl figure ol p section table ul".split()
)
_INLINE_BOILERPLATE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_STRUCTURE_TAGS = frozenset("html head body".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that a start tag implicitly closes, innermost first. Every block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply respond share sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget
    """.split())

# Boilerplate words that are just as likely to end a topic name, as in "market-share".
_AMBIGUOUS_WORDS = frozenset(
    "alert foot notice related reply respond share social".split()
)
# Words that only describe an element's position or shape.
_LAYOUT_WORDS = frozenset("""
    area article articles bar block body bottom box button buttons col container content entry global inner item items
    js left link links list main media outer page panel post posts primary reader right secondary section site slot
    stories text thread top unit user wrap wrapper
    """.split())
# The only class, id or role names that cause an inline element to be dropped.
_ADVERT_NAMES = frozenset("ad ads advert advertisement sponsored".split())
_COMMENT_HEADING_PATTERN = re.compile(
    r"\W*(\d+ |readers?'? |user )?(comments?|replies|responses)[\W\d]*", re.IGNORECASE
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
# Guards against Python's integer string conversion limit, which rejects numbers with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names that describe a page's state or topic, such as "has-sidebar", and say nothing about the element.
_IGNORED_NAME_PATTERN = re.compile(r"\b(?:has|with|no|category|tag)[-_]\S*|\d{3,}")


@dataclass
class Page:
    """A page's nodes in document order, stored as parallel lists. Node 0 is the root.

    A node's token is a hash of its path from the root, including the text itself for text nodes. Equal tokens
    therefore have the same role across pages. ``prose`` counts a text node's non-link characters. ``labels`` holds
    the text for text nodes, and the tag, classes, id and role for elements.
    """

    tokens: list[int] = field(default_factory=lambda: [0])
    parents: list[int] = field(default_factory=lambda: [0])
    kinds: list[int] = field(default_factory=lambda: [CONTAINER])
    prose: list[int] = field(default_factory=lambda: [0])
    labels: list[str] = field(default_factory=lambda: ["body"])

    def add(self, parent: int, kind: int, label: str, prose: int = 0) -> int:
        """Append a node and return its index."""
        self.tokens.append(
            xxh64_intdigest(label.encode(), self.tokens[parent] + (kind == TEXT)) >> 1
        )
        self.parents.append(parent)
        self.kinds.append(kind)
        self.prose.append(prose)
        self.labels.append(label)
        return len(self.tokens) - 1

    def totals(self, values: list[int], stop_kinds: Container[int] = ()) -> list[int]:
        """Sum ``values`` over each node's subtree. Nodes with a kind in ``stop_kinds`` add nothing to their parent."""
        totals = list(values)
        for node in range(len(totals) - 1, 0, -1):
            if self.kinds[node] not in stop_kinds:
                totals[self.parents[node]] += totals[node]
        return totals

    def content_below(
        self, root: int, excluded_nodes: Container[int] = ()
    ) -> list[int]:
        """Return ``root`` and its descendants in document order, pruning boilerplate and ``excluded_nodes`` subtrees."""
        subtree = {root: None}
        for node in range(root + 1, len(self.tokens)):
            if (
                self.parents[node] in subtree
                and self.kinds[node] != FURNITURE
                and node not in excluded_nodes
            ):
                subtree[node] = None
        return list(subtree)


def parse_page(html: str) -> Page:
    """Parse HTML in one pass, dropping scripts, styles and comments and keeping only the text of inline elements."""
    builder, position = _PageBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        if match[2]:
            tag = match[2].lower()
            if match[1]:
                builder.end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            else:
                builder.start(tag, match[3])
    builder.text(html[position:])
    return builder.finished()


def _parse_attributes(source: str) -> tuple[list[str], bool]:
    """Return an element's class, id and role names, and whether its attributes hide it."""
    if not source:
        return [], False
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(source)
    }
    names = _IGNORED_NAME_PATTERN.sub(
        "", " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    ).split()
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return names, bool(hidden)


def _is_boilerplate_name(tag: str, name: str) -> bool:
    """Return whether the full name indicates boilerplate: "related-posts" does, but "related-work" does not."""
    words = [
        word
        for word in map(str.lower, _NAME_WORD_PATTERN.findall(name))
        if word not in _LAYOUT_WORDS
    ]
    if tag not in _CONTAINER_TAGS or not words or words[-1] not in _BOILERPLATE_WORDS:
        return False
    return (
        _BOILERPLATE_WORDS.issuperset(words)
        or tag == "div"
        and words[-1] not in _AMBIGUOUS_WORDS
    )


class _PageBuilder:
    """Tracks the stack of open block elements and buffers inline content until the next block boundary."""

    def __init__(self) -> None:
        self.page = Page()
        self.open = [("body", 0)]
        self.open_counts = Counter()
        self.pending = []
        self.link_chars = 0
        self.in_link = False
        # Tag of the inline boilerplate element being skipped, with one entry per nesting level of that tag.
        self.skipping = []

    def text(self, source: str) -> None:
        if not self.skipping:
            self.pending.append(
                unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", source))
                if "&" in source
                else source
            )
            self.link_chars += self.in_link * len(self.pending[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.pending.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _TAG_KINDS:
            self._start_block(tag, *_parse_attributes(attributes))
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_STRUCTURE_TAGS:
            self.in_link |= tag == "a"
            if self.skipping:
                skip = tag == self.skipping[0]
            else:
                names, hidden = _parse_attributes(attributes)
                skip = (
                    tag in _INLINE_BOILERPLATE_TAGS
                    or hidden
                    or not _ADVERT_NAMES.isdisjoint(names)
                )
            if skip and not attributes.endswith("/"):
                self.skipping.append(tag)

    def end(self, tag: str) -> None:
        self.in_link &= tag != "a"
        if self.skipping and tag == self.skipping[0]:
            self.skipping.pop()
        elif tag in _TAG_KINDS:
            self._end_block()
            if tag in _HEADING_TAGS and self.open[-1][0] in _HEADING_TAGS:
                self._close()
            elif self.open_counts[tag]:
                while self._close() != tag:
                    pass

    def finished(self) -> Page:
        self._end_block()
        _unmark_headline_wrappers(self.page)
        return self.page

    def _start_block(self, tag: str, names: list[str], hidden: bool) -> None:
        self._end_block()
        for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if self.open[-1][0] == implied_end_tag:
                self._close()
        # The first <article> cannot be a comment on another article, so ignore its class, id and role.
        may_be_boilerplate = tag != "article" or "article" in self.open_counts
        is_boilerplate = (
            hidden
            or may_be_boilerplate
            and any(_is_boilerplate_name(tag, name) for name in names)
        )
        kind = FURNITURE if is_boilerplate else _TAG_KINDS[tag]
        self.open.append(
            (tag, self.page.add(self.open[-1][1], kind, " ".join([tag, *names])))
        )
        self.open_counts[tag] += 1

    def _close(self) -> str:
        tag, _ = self.open.pop()
        self.open_counts[tag] -= 1
        self.in_link = False
        return tag

    def _end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            _, element = self.open[-1]
            self.page.add(element, TEXT, text, max(len(text) - self.link_chars, 0))
            if self.page.kinds[
                element
            ] == HEADING and _COMMENT_HEADING_PATTERN.fullmatch(text):
                self.page.kinds[element] = CALL_FOR_COMMENTS
        self.pending, self.link_chars, self.skipping = [], 0, []


def _unmark_headline_wrappers(page: Page) -> None:
    """Reclassify boilerplate elements around the headline that are actually article headers or page wrappers.

    A page wrapper, such as a form enclosing the whole page, must also contain most of the non-headline prose.
    """
    headline_counts = page.totals([kind == HEADLINE for kind in page.kinds])
    heading_parents = {
        page.parents[node] for node, kind in enumerate(page.kinds) if kind == HEADING
    }
    candidates = [
        node
        for node, kind in enumerate(page.kinds)
        if kind == FURNITURE
        and (
            headline_counts[node]
            or node in heading_parents
            and "header" in page.labels[node]
        )
    ]
    if not candidates:
        return
    prose_totals = page.totals(
        [
            length * (page.kinds[parent] != HEADLINE)
            for length, parent in zip(page.prose, page.parents)
        ]
    )
    for node in candidates:
        if page.labels[page.parents[node]].startswith(("article", "main")):
            page.kinds[node] = BLOCK
        elif (
            2 * prose_totals[node] > prose_totals[0]
            and headline_counts[node] == headline_counts[0]
            and "header" not in page.labels[node]
        ):
            page.kinds[node] = CONTAINER
