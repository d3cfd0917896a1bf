"""Turns raw documents into training data: identify, deduplicate, pseudonymise, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.language import UNKNOWN, identify_languages, learn_profiles
from lakeshore.llm.mixing import mix_sources
from lakeshore.llm.near_duplicates import near_duplicates, with_keys
from lakeshore.llm.pieces import default_model, encode_documents
from lakeshore.llm.pseudonyms import DEMO_KEY, pseudonymize_documents
from lakeshore.workspace import new_run_dir, read_source


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that no language can be told for, and names the language of those that lack one."""
    found = identify_languages(docs, learn_profiles(docs))
    return (found.where(F.col("lang_pred") != UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, and one of rows that are repeated."""
    keyed = with_keys(docs, "doc_id", "_key").withColumn("_hash", F.xxhash64("text"))
    kept = near_duplicates(keyed, "_key").where("leads").select("_key", F.col("text_hash").alias("_hash"))
    return keyed.join(kept, ["_key", "_hash"], "left_semi").dropDuplicates(["_key", "_hash"]).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data with pseudonyms."""
    return pseudonymize_documents(docs, DEMO_KEY).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents, some of them twice and some not at all, so that sources have their target weights."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_documents(docs, default_model())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("mixing", mix_by_source),
    ("encoding", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each stage's result is written and read again."""
    path = new_run_dir(spark, "corpus")
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
