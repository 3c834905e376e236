"""From raw documents to the shards of a training corpus, in five stages.

Every stage takes what the one before it kept and returns whole rows of ``documents``; the last one
returns where each row goes. Between stages the rows are stored in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tarmac.llm.decontamination import without_leaks
from tarmac.llm.jaccard_join import similar_groups
from tarmac.llm.jobs import MIX_WEIGHTS, SAMPLE_LONGEST, SAMPLE_TEXTS, mix_levels, read_table
from tarmac.llm.language import UNKNOWN, fit_trees, has_letter, identify_language, sample_texts
from tarmac.llm.mixing import mix_whole_rows
from tarmac.llm.sharding import NEW_REGION, REGIONS, place_on_shards
from tarmac.llm.store import stored


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter; where ``lang`` is NULL, the predicted language fills it.

    It stays NULL when no labelled text exists to learn a language from.
    """
    trees = fit_trees(sample_texts(docs, SAMPLE_TEXTS, SAMPLE_LONGEST))
    rows = docs.where(has_letter(F.col("text"))).select(F.struct("*").alias("row"), "text")
    told = identify_language(rows, trees, carried="row")
    filled = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(UNKNOWN))).alias("lang")
    return told.select(*(filled if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near duplicates the document with the least id."""
    others = stored(similar_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("other_id")))
    return docs.join(others, docs["doc_id"] == others["other_id"], "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, and in as many further epochs as bring the sources to their target weights."""
    return mix_whole_rows(docs, mix_levels(), MIX_WEIGHTS)


def dealt_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and place of each row."""
    return place_on_shards(docs, REGIONS, {**REGIONS, **NEW_REGION})


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed_to_weights),
    ("sharding", dealt_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
