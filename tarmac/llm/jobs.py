"""Corpus jobs: each takes (spark, data_dir) and returns a DataFrame over the whole tables in that folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tarmac.llm.decontamination import find_leaks
from tarmac.llm.jaccard_join import similar_groups
from tarmac.llm.language import fit_trees, identify_language, sample_texts
from tarmac.llm.lexical_search import rank_documents
from tarmac.llm.licenses import find_licenses, license_digest
from tarmac.llm.mixing import mix_sources
from tarmac.llm.personal_data import find_personal_data, personal_data_digest
from tarmac.llm.quality_rules import judge_quality
from tarmac.llm.repeated_strings import remove_repeats
from tarmac.llm.secrets import find_secrets, secrets_digest
from tarmac.llm.sharding import NEW_REGION, REGIONS, place_on_shards

#: Labelled texts per language from which language trees are fitted, and the characters taken of each at most.
SAMPLE_TEXTS, SAMPLE_LONGEST = 200, 20_000

#: Texts that carry a licence are a domain of their own with a tenth of the mix; English gets a triple share.
MIX_WEIGHTS = {"licensed": 1.0, "open": 9.0, "licensed/en": 3.0, "open/en": 3.0}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def mix_levels() -> dict[str, Column]:
    """Domain, language and source of a document."""
    licensed = F.coalesce(F.col("text").rlike("(?i)licen[cs]e"), F.lit(False))
    return {
        "domain": F.when(licensed, "licensed").otherwise("open"),
        "language": F.col("lang"),
        "origin": F.col("source"),
    }


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a training mix with as many tokens as the corpus, by domain, language and source weights."""
    return mix_sources(read_table(spark, data_dir, "documents"), mix_levels(), MIX_WEIGHTS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates: five-word shingles, Jaccard similarity of 0.8 or more."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data_digest(find_personal_data(read_table(spark, data_dir, "documents")))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document."""
    return secrets_digest(find_secrets(read_table(spark, data_dir, "documents")))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when byte strings of 100 that stood earlier in the corpus are removed."""
    return remove_repeats(read_table(spark, data_dir, "documents"))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for each document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of each document by its id, now and after one more shard is added."""
    placed = place_on_shards(read_table(spark, data_dir, "documents"), REGIONS, {**REGIONS, **NEW_REGION})
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    found = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.drop("row_key")


def held_out() -> Column:
    """Whether a document is kept from fitting, to measure predictions on it: a quarter of all, by doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by trees fitted on documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    trees = fit_trees(sample_texts(docs.where(~held_out()), SAMPLE_TEXTS, SAMPLE_LONGEST))
    return identify_language(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or worded in each document."""
    return license_digest(find_licenses(read_table(spark, data_dir, "documents")))


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents whose words fit each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
