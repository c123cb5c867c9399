"""Extract the main text of web pages by inferring a template per host (based on Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often on every page, so tokens with the same
occurrence vector across a host's pages form an equivalence class. A class is valid if its tokens appear in a
consistent order and are nested in a slot of the higher-support classes. The valid classes form the template, and
variable content fills the slots between their tokens. Each page then votes on which element holds the article.

Extraction matches a page against the nested classes. Unmatched text becomes slot values, and the values in the
content slot make up the article.
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    lower,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from vouchercast.llm.batches import iter_number_lists, slices
from vouchercast.llm.frames import look_up, settle, utf8_bytes
from vouchercast.llm.html_articles import (
    PageLayout,
    find_article_text_nodes,
    find_content_element,
)
from vouchercast.llm.html_pages import ARTICLE, CONTAINER, TEXT, Page, parse_page

_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_MEMBER_FIELDS = ("token", "class", "kind", "support", "slot_after")
_SLOT_VALUES_SCHEMA = "page_id bigint, url string, place int, slot string, text string, in_article boolean"
_TEMPLATE_TEXTS_EXPR = f"filter(members, member -> member.kind = {TEXT}).token AS fixed"
_OUTLINE_FIELDS = {
    "tokens": pa.int64(),
    "parents": pa.int32(),
    "kinds": pa.int8(),
    "prose": pa.int32(),
}
_OUTLINES_SCHEMA = """
    host string, page bigint, tokens array<bigint>, parents array<int>, kinds array<tinyint>, prose array<int>,
    occurrences array<int>"""
_CLASS_USAGES_SCHEMA = "host string, vote bigint, prose bigint, uses array<struct<class: bigint, order: bigint, slot_after: bigint>>"
_CLASS_USAGE_LIST_TYPE = pa.list_(
    pa.struct(
        [("class", pa.int64()), ("order", pa.int64()), ("slot_after", pa.int64())]
    )
)


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for template inference.

    A class must occur on at least ``min_pages`` pages and ``min_share`` of its host's pages. It must be consistently
    ordered and properly nested on at least ``min_agreement`` of the pages where it occurs.

    ``min_share`` also caps template size at the average number of tokens per page divided by ``min_share``.
    """

    min_pages: int = 3
    min_share: float = 0.3
    min_agreement: float = 0.8


class SlotValue(NamedTuple):
    """Text in a template slot. ``slot`` is the tag, classes, id and role of the nearest enclosing template element."""

    slot: str
    text: str
    in_article: bool


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row, using the output of ``infer_templates``.

    The text comes from the template's content slot, excluding elements marked up as boilerplate. Character
    references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    ``by_template`` is false if the host has no template or the page has a different layout; the content element is
    then chosen from the page alone. Ties between articles go to the first. Null, empty and contentless pages yield
    an empty string, duplicate rows are preserved, and null URLs are grouped under one host.
    """
    schema = "page_id bigint, url string, text string, by_template boolean"
    return _join_templates(pages, templates).mapInArrow(
        _extract_article_batches, schema
    )


def extract_slots(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract all non-template text, such as bylines, prices and comments, as one row per page and ``SlotValue``.

    ``place`` is the value's zero-based index in its page. Rows with ``in_article`` set make up the text returned by
    ``extract_main_text``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SLOT_VALUES_SCHEMA))
    return _join_templates(pages, templates).mapInArrow(
        partial(_extract_slot_batches, arrow_schema), _SLOT_VALUES_SCHEMA
    )


def _join_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        *_host_and_html_columns(),
    )
    return look_up(pages_with_host, templates, "host", spread_by="page_id")


def infer_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return one row per ``host`` that has a template, with its ``members`` and its ``content`` element's token.

    Each member has a ``token``, ``kind``, equivalence ``class``, ``support`` (page count) and ``slot_after``, the
    token of a higher-support class after which its class is nested. Pages are deduplicated by host and HTML.
    Tied votes go to the element with more prose, then to the larger token. Hosts with no variable prose get no
    template, since their layout cannot be distinguished from their content.
    """
    raw_outlines = pages.select(*_host_and_html_columns()).mapInArrow(
        _build_outlines, _OUTLINES_SCHEMA
    )
    outlines = settle(raw_outlines.dropDuplicates(["host", "page"]))
    classes = settle(_find_equivalence_classes(outlines, settings))
    members_by_host = classes.groupBy("host").agg(
        collect_list(struct("*")).alias("members")
    )
    classes_by_host = settle(
        members_by_host.selectExpr(
            "host",
            "members.token",
            "members.class",
            "members.support",
            _TEMPLATE_TEXTS_EXPR,
        )
    )
    with_classes = look_up(outlines, classes_by_host, "host", spread_by="page").where(
        "token IS NOT NULL"
    )
    usages = settle(
        with_classes.mapInArrow(_extract_class_usages, _CLASS_USAGES_SCHEMA)
    )
    votes = usages.groupBy("host", col("vote").alias("token")).agg(
        count("*").alias("votes"), F.sum("prose").alias("prose")
    )
    members = classes.join(
        _find_valid_classes(usages, settings), ["host", "class"]
    ).join(votes, ["host", "token"], "left")
    templates = members.groupBy("host").agg(
        collect_list(struct(*_MEMBER_FIELDS)).alias("members"),
        F.max(when(col("votes") > 0, struct("votes", "prose", "token"))).token.alias(
            "content"
        ),
    )
    return settle(templates.where("content IS NOT NULL"))


def _host_and_html_columns() -> tuple[Column, Column]:
    host = lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1))
    return host.alias("host"), utf8_bytes("html").alias("html")


def _find_equivalence_classes(
    outlines: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Return each host's frequent tokens with their ``class``, an order-independent hash of the occurrence vector."""
    nodes = outlines.select(
        "host", "page", inline(arrays_zip("tokens", "kinds", "occurrences"))
    )
    token_stats = (
        nodes.where("occurrences > 0")
        .groupBy("host", col("tokens").alias("token"))
        .agg(
            F.min("kinds").alias("kind"),
            count("*").alias("support"),
            bit_xor(xxhash64("page", "occurrences")).alias("class"),
        )
    )
    recurring_tokens = settle(token_stats.where(col("support") >= settings.min_pages))
    with_page_counts = look_up(
        recurring_tokens,
        outlines.groupBy("host").agg(count("*").alias("pages")),
        "host",
        spread_by="token",
    )
    frequent_tokens = with_page_counts.where(
        col("support") >= settings.min_share * col("pages")
    )
    # Drop text-only classes: text that recurs without its own markup is a common sentence, not part of the layout.
    has_markup = bool_or(col("kind") != TEXT).over(Window.partitionBy("host", "class"))
    return (
        frequent_tokens.withColumn("has_markup", has_markup)
        .where("has_markup")
        .select(*token_stats.columns)
    )


def _find_valid_classes(usages: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return classes that are consistently ordered and properly nested on enough pages, with their most common slot."""
    slot_counts = (
        usages.select("host", inline("uses"))
        .groupBy("host", "class", "order", "slot_after")
        .count()
    )
    order_counts = slot_counts.groupBy("host", "class", "order").agg(
        F.sum("count").alias("pages"),
        F.max(struct("count", "slot_after")).slot_after.alias("slot_after"),
    )
    valid_order_stats = when(col("order").isNotNull(), struct("pages", "slot_after"))
    class_stats = order_counts.groupBy("host", "class").agg(
        F.sum("pages").alias("pages"), F.max(valid_order_stats).alias("usual")
    )
    valid_classes = class_stats.where(
        col("usual.pages") >= settings.min_agreement * col("pages")
    )
    return valid_classes.select("host", "class", "usual.slot_after")


def _parse_pages(batch: pa.RecordBatch) -> list[Page]:
    return [
        parse_page(html.decode(errors="replace")) for html in batch["html"].to_pylist()
    ]


def _build_outlines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield page structures without text. ``occurrences`` holds each token's count at its first node, and 0 elsewhere."""
    for batch in slices(batches, "html"):
        pages = _parse_pages(batch)
        token_counts = [Counter(page.tokens) for page in pages]
        occurrences = [
            [counts.pop(token, 0) for token in page.tokens]
            for page, counts in zip(pages, token_counts)
        ]
        yield pa.record_batch(
            {
                "host": batch["host"],
                "page": [
                    xxh64_intdigest(html) >> 1 for html in batch["html"].to_pylist()
                ],
                **{
                    name: pa.array(
                        [getattr(page, name) for page in pages], pa.list_(value_type)
                    )
                    for name, value_type in _OUTLINE_FIELDS.items()
                },
                "occurrences": pa.array(occurrences, pa.list_(pa.int32())),
            }
        )


def _extract_class_usages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = map(Page, *(iter_number_lists(batch[name]) for name in _OUTLINE_FIELDS))
        host_classes = zip(
            *(
                iter_number_lists(batch[name])
                for name in ("token", "class", "support", "fixed")
            )
        )
        votes, prose_lengths, usages = [], [], []
        for page, (tokens, classes, supports, static_text_tokens) in zip(
            pages, host_classes
        ):
            content_node = find_content_element(page, set(static_text_tokens))
            votes.append(None if content_node is None else page.tokens[content_node])
            prose_lengths.append(page.totals(page.prose)[content_node or 0])
            usages.append(
                find_class_usages(
                    page.tokens, dict(zip(tokens, zip(classes, supports)))
                )
            )
        columns = (
            batch["host"],
            pa.array(votes, pa.int64()),
            pa.array(prose_lengths, pa.int64()),
            pa.array(usages, _CLASS_USAGE_LIST_TYPE),
        )
        yield pa.record_batch(list(columns), ["host", "vote", "prose", "uses"])


def find_class_usages(
    tokens: list[int], members: Mapping[int, tuple[int, int]]
) -> list[tuple[int, int | None, int | None]]:
    """Return each class on a page with a hash of its token order and the token after which it is nested.

    ``members`` maps each token to its class and support. Classes are processed in descending order of support. The
    order hash is None if the class does not repeat a single sequence, or if a repetition spans a token of a
    previously accepted class.
    """
    positions_by_class = defaultdict(list)
    for position, token in enumerate(tokens):
        if token in members:
            positions_by_class[members[token]].append(position)
    accepted_positions, usages = [], []
    for (class_id, _), positions in sorted(
        positions_by_class.items(), key=lambda item: (-item[0][1], item[1][0])
    ):
        sequence = [tokens[position] for position in positions]
        period = len(set(sequence))
        is_ordered = sequence == sequence[:period] * (len(positions) // period)
        spans = zip(positions[::period], positions[period - 1 :: period])
        if is_ordered and all(
            bisect(accepted_positions, first) == bisect(accepted_positions, last)
            for first, last in spans
        ):
            n_preceding = bisect(accepted_positions, positions[0])
            usages.append(
                (
                    class_id,
                    hash(tuple(sequence[:period])),
                    (
                        tokens[accepted_positions[n_preceding - 1]]
                        if n_preceding
                        else None
                    ),
                )
            )
            accepted_positions = sorted(accepted_positions + positions)
        else:
            usages.append((class_id, None, None))
    return usages


def match_template(
    page: Page, members: Mapping[int, dict], content_token: int | None
) -> PageLayout:
    """Match a page against template ``members``, keyed by token, keeping those whose class is nested as expected.

    A class that appears before its ``slot_after`` token is a false match and is excluded from the layout.
    """
    unseen_tokens = set(page.tokens)
    class_validity = {}
    matched = {}
    for member in (members[token] for token in page.tokens if token in members):
        if class_validity.setdefault(
            member["class"], member["slot_after"] not in unseen_tokens
        ):
            matched[member["token"]] = member
        unseen_tokens.discard(member["token"])
    static_text_tokens = {
        token for token, member in matched.items() if member["kind"] == TEXT
    }
    containers = (
        member for member in members.values() if member["kind"] in (CONTAINER, ARTICLE)
    )
    captioned = (
        member for member in containers if member["slot_after"] in static_text_tokens
    )
    captions = {
        member["slot_after"]
        for member in captioned
        if member["support"] < members[member["slot_after"]]["support"]
    }
    return PageLayout(
        matched.keys() - static_text_tokens,
        content_token if content_token in matched else None,
        static_text_tokens,
        captions,
    )


def iter_slot_values(page: Page, layout: PageLayout) -> Iterator[SlotValue]:
    """Yield a value for each text node that is part of the article or is not template text, in document order."""
    article_nodes = set(find_article_text_nodes(page, layout))
    slot_nodes = [0]
    for node, token in enumerate(page.tokens[1:], 1):
        slot_nodes.append(
            node if token in layout.slots else slot_nodes[page.parents[node]]
        )
        if (
            node in article_nodes
            or page.kinds[node] == TEXT
            and token not in layout.fixed
        ):
            yield SlotValue(
                page.labels[slot_nodes[node]], page.labels[node], node in article_nodes
            )


def _match_pages(
    batch: pa.RecordBatch,
) -> Iterator[tuple[PageLayout, Sequence[SlotValue]]]:
    templates_by_host = {}
    for row_index, (page, host) in enumerate(
        zip(_parse_pages(batch), batch["host"].to_pylist())
    ):
        if host not in templates_by_host:
            members = {
                member["token"]: member
                for member in batch["members"][row_index].as_py() or ()
            }
            templates_by_host[host] = members, batch["content"][row_index].as_py()
        layout = match_template(page, *templates_by_host[host])
        yield layout, list(iter_slot_values(page, layout))


def _extract_article_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        layouts, values_per_page = zip(*_match_pages(batch))
        texts = [
            "\n\n".join(value.text for value in values if value.in_article)
            for values in values_per_page
        ]
        by_template = [layout.content is not None for layout in layouts]
        columns = {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "by_template": by_template,
        }
        yield pa.record_batch(columns)


def _extract_slot_batches(
    fields: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        pages = zip(batch.select(["page_id", "url"]).to_pylist(), _match_pages(batch))
        rows = [
            {**page, "place": i, **value._asdict()}
            for page, (_, values) in pages
            for i, value in enumerate(values)
        ]
        yield pa.RecordBatch.from_pylist(rows, fields)
