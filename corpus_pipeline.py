"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory containing the auxiliary tables.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from vouchercast.llm.decontamination import drop_contaminated
from vouchercast.llm.frames import read_corpus_table, settle
from vouchercast.llm.jobs import SHARD_COUNT, read_training_labels
from vouchercast.llm.mixing import mix_sources, build_mixture_plan
from vouchercast.llm.sharding import shard_documents, with_reading_order
from vouchercast.llm.simhash import drop_near_duplicates
from vouchercast.llm.toxicity import drop_toxic
from vouchercast.sources.storage import join_path, passing_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null text is scored as empty, long text is not truncated, and duplicate rows get the same classification.
    """
    return drop_toxic(docs, read_training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of similar SimHash fingerprints.

    Null texts and texts with no words form one cluster, null IDs sort last, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null texts and texts with no words are kept, and long texts are searched in full. Duplicate rows are either all
    kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so that each source reaches its target weight. Copies keep their ID.

    A null source is treated as its own source, null texts are sampled at their source's rate, and sources with no
    text are dropped.
    """
    return mix_sources(docs, build_mixture_plan(docs), details=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard, a position within that shard, and a shuffled ``read_order`` for training.

    Copies are distinguished by their position in the materialized mixture, so they do not end up adjacent. Null
    metadata sorts first, and some shards are empty if there are fewer rows than shards.
    """
    return with_reading_order(
        shard_documents(docs, SHARD_COUNT, identity=monotonically_increasing_id())
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage.

    Each intermediate output is deleted once the next is written, so at most two exist at a time. Empty input is
    supported, and extra columns are preserved unless the final stage produces a column with the same name.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as previous_cleanup:
        for stage in intermediate_stages:
            with ExitStack() as current_cleanup:
                temp_dir = current_cleanup.enter_context(passing_folder(spark))
                docs = settle(
                    stage(spark, docs, sf_dir), join_path(temp_dir, "documents")
                )
                previous_cleanup.close()
                previous_cleanup.push(current_cleanup.pop_all())
        return settle(final_stage(spark, docs, sf_dir))
