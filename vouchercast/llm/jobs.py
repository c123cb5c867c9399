"""Jobs that run each corpus operator with its production settings on a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from vouchercast.llm.chat import TURNS_PER_PART, format_conversations
from vouchercast.llm.chat_digests import compute_digests
from vouchercast.llm.collocations import mine_collocations
from vouchercast.llm.conversation_repair import repair_conversations
from vouchercast.llm.decontamination import compute_contamination
from vouchercast.llm.frames import read_corpus_table, utf8_bytes
from vouchercast.llm.html_extraction import infer_templates, extract_main_text
from vouchercast.llm.mixing import mix_sources, build_mixture_plan
from vouchercast.llm.phrase_index import build_index
from vouchercast.llm.quality import apply_quality_rules
from vouchercast.llm.sharding import (
    estimated_document_size,
    shard_documents,
    write_shards,
)
from vouchercast.llm.simhash import find_near_duplicate_groups
from vouchercast.llm.suffix_dedup import remove_repeated_substrings
from vouchercast.llm.token_files import read_token_files, write_token_files
from vouchercast.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from vouchercast.llm.window_dedup import remove_repeated_windows
from vouchercast.sources.storage import join_path, create_scratch_folder

SHARD_COUNT = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
# Hold out the labels of one in N documents from training and calibration.
HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether a row's label is held out for classifier evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, lit(False)
    )


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def _resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return join_path(output_dir or create_scratch_folder(spark), name)


def benchmark_contamination(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Count each document's words covered by a benchmark item's 10-grams, and summarize the matching items."""
    index = build_index(
        _read_documents(spark, folder),
        _resolve_output_path(spark, output_dir, "phrase_index"),
    )
    return compute_contamination(
        index, read_corpus_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near_hit",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, folder))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, filter result, and text with its source's common lines removed."""
    leading_columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    results = apply_quality_rules(_read_documents(spark, folder))
    return results.select(
        *leading_columns, "n_common_lines", "n_clean_words", "depleted", "clean_text"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the remaining text."""
    return remove_repeated_substrings(_read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting each source by the square root of its size."""
    documents = _read_documents(spark, folder)
    return mix_sources(documents, build_mixture_plan(documents))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, with predictions at 0.5 and at its language-specific threshold."""
    return classify_toxicity(
        _read_documents(spark, folder), read_training_labels(spark, folder)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def token_file_contents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read back each document's offset, token count and checksum.

    Defaults to the byte-level tokenizer in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ).read_text(encoding="utf-8")
    path = _resolve_output_path(spark, output_dir, "tokens")
    write_token_files(
        _read_documents(spark, folder), path, tokenizer_json, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and whether it came from the content slot of its host's template."""
    pages = read_corpus_table(spark, folder, "pages")
    texts = extract_main_text(pages, infer_templates(pages))
    return texts.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "by_template",
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as a single string with chat markup, along with its loss mask."""
    return format_conversations(read_corpus_table(spark, folder, "conversations"))


def compute_conversation_digests(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format plain conversations, then compute digests of their turns and of the text selected by their loss masks."""
    return compute_digests(
        format_conversations(turns, turns_per_part=turns_per_part)
    ).selectExpr(
        "tree_id AS conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def shard_contents(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    balance: str = "rows",
) -> DataFrame:
    """Write the documents as shards in Hilbert curve order, then read back each document's location and checksum."""
    sharded = shard_documents(
        _read_documents(spark, folder), SHARD_COUNT, balance=balance
    )
    return write_shards(
        sharded, _resolve_output_path(spark, output_dir, "sharded")
    ).select(
        "doc_id",
        estimated_document_size().alias("size"),
        crc32(utf8_bytes("text")).alias("text_crc32"),
        lit(balance).alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its parts, and ``n`` is the language's word count.
    """
    return mine_collocations(_read_documents(spark, folder)).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Count each conversation's errors and repair its turns with minimum-cost edits."""
    return repair_conversations(read_corpus_table(spark, folder, "conversations"))


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's removed word count and a digest of the remaining text."""
    results = remove_repeated_windows(_read_documents(spark, folder))
    return results.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )
