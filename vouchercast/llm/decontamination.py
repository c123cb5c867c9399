"""Detect and remove training documents that overlap with a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
)

from vouchercast.llm.frames import exclude_keys
from vouchercast.llm.phrase_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
)
from vouchercast.sources.storage import join_path, passing_folder

WINDOW_WORDS = 10
PROXIMITY_SLACK = 2


def compute_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slack: int = PROXIMITY_SLACK,
) -> DataFrame:
    """Compute each document's overlap with ``benchmark``, returning one row per row in ``index``.

    Of a document's ``n_words``, ``n_hit`` counts those covered by an exact match of ``window`` words, and
    ``n_near_hit`` those covered by an exact or proximity match. ``item_ids`` lists the distinct benchmark items
    with an exact match, sorted lexicographically. Documents and items whose text is null or contains no words
    never match. An empty benchmark yields no contamination.
    """
    matches = find_phrases(index, benchmark, window, slack).distinct()
    is_exact = col("exact")
    match_stats = (
        matches.withColumns(
            {
                "hit": _newly_covered_word_count(is_exact),
                "near_hit": _newly_covered_word_count(lit(True)),
            }
        )
        .groupBy("key")
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near_hit").alias("n_near_hit"),
            sort_array(collect_set(when(is_exact, col("item_id")))).alias("item_ids"),
        )
    )
    return (
        get_indexed_documents(index)
        .join(match_stats, "key", "left")
        .fillna(0, ["n_hit", "n_near_hit"])
        .withColumns(
            {"item_ids": coalesce("item_ids", array()), "doc_id": col("key.doc_id")}
        )
    )


def _newly_covered_word_count(counts: Column) -> Column:
    """Count the words in a match that are not covered by earlier matches in the same document.

    Only matches where the boolean column ``counts`` is true are considered.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_previous_end = F.max(when(counts, col("end"))).over(preceding_window)
    return when(
        counts, greatest(col("end") - greatest("start", max_previous_end), lit(0))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents with an exact match of ``window`` words in any benchmark item, preserving all columns.

    The temporary index is as large as the corpus, so it is deleted as soon as the matching keys are materialized.
    """
    with passing_folder(documents.sparkSession) as temp_dir:
        index = build_index(documents, join_path(temp_dir, "index"))
        return exclude_keys(documents, find_phrases(index, benchmark, window))
