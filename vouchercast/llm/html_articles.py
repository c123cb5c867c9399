"""Extract the article from a parsed page, using layout information from the host's template."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from itertools import pairwise

from vouchercast.llm.html_pages import (
    ARTICLE,
    BLOCK,
    CALL_FOR_COMMENTS,
    CELL,
    CONTAINER,
    FURNITURE,
    HEADING,
    HEADLINE,
    LIST,
    TEXT,
    Page,
)

# Weight of a headline, in characters of prose, when scoring candidate content elements.
HEADLINE_WEIGHT = 500
# If there is no headline, the search descends into an element with at least this fraction of its parent's prose.
MAIN_CONTENT_SHARE = 2 / 3
# An element with less than this fraction of its text outside links is treated as a menu or an advert.
MIN_PROSE_SHARE = 0.25


@dataclass(frozen=True)
class PageLayout:
    """The tokens of a page that match its template. The defaults represent a page without a template.

    ``slots`` are the template's elements, and ``content`` is the one that contains the article. ``fixed`` are its
    boilerplate texts. Those in ``list_captions`` are followed by a list of records on some pages but not on others.
    """

    slots: Collection[int] = ()
    content: int | None = None
    fixed: Collection[int] = ()
    list_captions: Collection[int] = ()


def find_content_element(
    page: Page, fixed_tokens: Collection[int], expected_token: int | None = None
) -> int | None:
    """Return the node that contains the article, or None if the page has no prose outside ``fixed_tokens``.

    Prefer the highest-scoring element with ``expected_token``. If there is none, descend from the root as long as one
    child contains the article: it is marked as an article, has the headline, or has most of the prose. Ties are broken
    by document order.
    """
    variable_sizes = [
        0 if token in fixed_tokens else size
        for token, size in zip(page.tokens, page.prose)
    ]
    headline_mask = [
        size > 0 and page.kinds[parent] == HEADLINE
        for size, parent in zip(variable_sizes, page.parents)
    ]
    headline_counts = page.totals(headline_mask, [FURNITURE])
    prose_sizes = page.totals(
        [
            size * (not is_headline)
            for size, is_headline in zip(variable_sizes, headline_mask)
        ],
        [FURNITURE],
    )
    children = defaultdict(list)

    def score_node(node: int) -> int:
        return prose_sizes[node] + HEADLINE_WEIGHT * bool(headline_counts[node])

    for node in page.content_below(0)[1:]:
        if page.kinds[node] in (CELL, CONTAINER, ARTICLE) and (
            score_node(node) or page.kinds[node] == ARTICLE
        ):
            children[page.parents[node]].append(node)
    if matching_nodes := [
        node
        for nodes in children.values()
        for node in nodes
        if page.tokens[node] == expected_token
    ]:
        return max(matching_nodes, key=score_node)
    node = 0
    while page.kinds[node] != ARTICLE and children[node]:
        child = max(children[node], key=score_node)
        has_main_content = (
            headline_counts[child]
            and prose_sizes[child]
            or not headline_counts[node]
            and prose_sizes[child] >= MAIN_CONTENT_SHARE * prose_sizes[node]
        )
        if not has_main_content and page.kinds[child] != ARTICLE:
            break
        node = child
    return node if score_node(node) else None


def find_article_text_nodes(page: Page, layout: PageLayout = PageLayout()) -> list[int]:
    """Return the article's headline and body text nodes in document order, excluding link and comment containers.

    Template text is kept where it is an ordinary block of the article: as a heading above variable text, in a block
    whose token also contains variable text, or in an unnamed element inside a marked article.
    """
    content_root = find_content_element(page, layout.fixed, layout.content)
    if content_root is None:
        return []
    excluded_containers = _find_link_containers(
        page, content_root
    ) | _find_comment_containers(page, content_root, layout.list_captions)
    text_nodes = [
        node
        for node in page.content_below(content_root, excluded_containers)
        if page.kinds[node] == TEXT
    ]
    variable_nodes = {
        node for node in text_nodes if page.tokens[node] not in layout.fixed
    }
    variable_parent_tokens = {
        page.tokens[page.parents[node]] for node in variable_nodes
    }
    article_nodes = []
    for node, next_node in pairwise([*text_nodes, None]):
        parent = page.parents[node]
        is_unnamed_in_article = (
            page.kinds[content_root] == ARTICLE and " " not in page.labels[parent]
        )
        is_body_text = page.tokens[parent] in variable_parent_tokens and page.kinds[
            parent
        ] in (BLOCK, HEADING, HEADLINE)
        if (
            node in variable_nodes
            or is_unnamed_in_article
            or is_body_text
            or page.kinds[parent] == HEADING
            and next_node in variable_nodes
        ):
            article_nodes.append(node)
    has_headline = any(
        page.kinds[page.parents[node]] == HEADLINE for node in article_nodes
    )
    return (
        article_nodes
        if has_headline or not article_nodes
        else _find_preceding_headline(page, content_root, layout.fixed) + article_nodes
    )


def get_article_text(page: Page, layout: PageLayout = PageLayout()) -> str:
    """Return the article's text blocks, separated by blank lines."""
    return "\n\n".join(
        page.labels[node] for node in find_article_text_nodes(page, layout)
    )


def _find_preceding_headline(
    page: Page, content_root: int, fixed_tokens: Collection[int]
) -> list[int]:
    """Find the nearest headline before ``content_root``, skipping links and template text such as the site name."""
    return [
        node
        for node in page.content_below(0)
        if node < content_root and page.kinds[page.parents[node]] == HEADLINE
        if page.prose[node] and page.tokens[node] not in fixed_tokens
    ][-1:]


def _find_link_containers(page: Page, content_root: int) -> set[int]:
    """Find containers that consist mostly of links. Lists are included unless they are inside a marked article."""
    candidate_kinds = (
        (CONTAINER,) if page.kinds[content_root] == ARTICLE else (CONTAINER, LIST)
    )
    candidates = [
        node
        for node in page.content_below(content_root)[1:]
        if page.kinds[node] in candidate_kinds
    ]
    if not candidates:
        return set()
    text_sizes = page.totals(
        [len(label) * (kind == TEXT) for label, kind in zip(page.labels, page.kinds)],
        [FURNITURE],
    )
    prose_sizes = page.totals(page.prose, [FURNITURE])
    headline_counts = page.totals([kind == HEADLINE for kind in page.kinds])
    return {
        node
        for node in candidates
        if prose_sizes[node] < MIN_PROSE_SHARE * text_sizes[node]
        and not headline_counts[node]
    }


def _find_comment_containers(
    page: Page, content_root: int, list_captions: Collection[int]
) -> set[int]:
    """Find containers with only a caption and records, where the caption invites comments or can appear without records.

    An article section does not match even if all pages share its heading, as it is never empty or has text of its own.
    """
    container_by_node = {content_root: content_root}
    texts_by_container = defaultdict(list)
    for node in page.content_below(content_root)[1:]:
        container_by_node[node] = (
            node
            if page.kinds[node] in (LIST, CONTAINER, ARTICLE)
            else container_by_node[page.parents[node]]
        )
        if page.kinds[node] == TEXT:
            texts_by_container[container_by_node[node]].append(node)
    return {
        container
        for container, (caption, *other_texts) in texts_by_container.items()
        if page.kinds[container] == CONTAINER and not other_texts
        if page.tokens[caption] in list_captions
        or page.kinds[page.parents[caption]] == CALL_FOR_COMMENTS
    }
