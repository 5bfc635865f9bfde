"""The training corpus pipeline: from raw documents to token ids, stage by stage.

Every stage gets the documents that the one before kept, and its result is stored before the next
one starts, so a failed run loses one stage at most. Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import bpe, decontamination, jobs, language, pii, similarity
from martwright.llm.batches import keep, ship_package
from martwright.sources.tables import table_path

# Documents whose language is less certain than this are not text in any known language.
LEAST_CONFIDENCE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are text in a language which the corpus has labels for."""
    ship_package(spark)
    judged = language.identify(docs.select("text", F.struct("*").alias("row")), language.train(docs))
    wanted = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_CONFIDENCE)
    return judged.where(wanted).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Documents link when they share 80 % of their five-word shingles.
    """
    ship_package(spark)
    groups = similarity.near_duplicates(docs, width=5, percent=80)
    # The ids that need attention are stored first. Spark then knows how few they are, and sends them
    # to the documents instead of moving all texts.
    special = keep(
        groups.where("doc_id is not null")
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("doc_id") != F.col("component_id")).alias("removed"), F.count("*").alias("n"))
        .where("removed or n > 1"),
        "removed_or_repeated",
    )
    repeated = docs.join(special.where("not removed"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(special, "doc_id", "left_anti").select(*docs.columns).unionByName(repeated.select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that repeat a passage of a benchmark."""
    ship_package(spark)
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    leaks = keep(decontamination.contaminated(docs, benchmark).select("doc_id"), "benchmark_leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates under a key that is drawn for this run and kept nowhere."""
    others = F.struct(*(c for c in docs.columns if c != "text")).alias("others")
    replaced = pii.replace_personal_data(docs.select("text", others), secrets.token_hex(32))
    replaced = replaced.select("text", "others.*").withColumn("n_chars", F.length("text").cast("long"))
    return replaced.select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document, and decode it again to prove that nothing was lost."""
    ship_package(spark)
    tokenizer = bpe.read_vocabulary(jobs.tokenizer_file(jobs.BPE_FILE))
    encoded = bpe.encode_checked(docs.select("doc_id", "text"), tokenizer)
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "round_trip")


STAGES = [
    ("known_language", known_language),
    ("one_of_each_group", one_of_each_group),
    ("without_benchmarks", without_benchmarks),
    ("without_personal_data", without_personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name)
    return docs
