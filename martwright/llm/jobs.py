"""The operators applied to the tables of an input folder.

Each job is a function of (spark, folder) that reads ``<folder>/<table>.parquet``
and returns a DataFrame. Jobs that need a tokenizer take the folder with the
vocabulary files, by default the one that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import (
    bpe,
    decontamination,
    divergence,
    grammar,
    language,
    line_quality,
    neighbours,
    pages,
    periodic,
    pii,
    similarity,
    unigram,
    urls,
)
from martwright.llm.batches import ship_package
from martwright.sources import storage
from martwright.sources.tables import table_path

BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"

# Host, path and verdict of the explicit rules for web pages.
PAGE_RULES = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(folder, table))


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number of unigram tokens of every document, for budgeting a training run."""
    pieces = unigram.read_pieces(tokenizer_file(PIECES_FILE, tokenizers))
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return unigram.count_tokens(documents, pieces).select("doc_id", "n_tokens")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them.

    ``ids_sha256`` is taken over the decimal ids joined by commas, so that two runs or two
    tokenizers can be compared without keeping the ids.
    """
    tokenizer = bpe.read_vocabulary(tokenizer_file(BPE_FILE, tokenizers))
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    decoded = bpe.decode(bpe.encode(documents, tokenizer).drop("text"), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_id_shards(
    spark: SparkSession, folder: str, tokenizers: str | None = None, location: str | None = None
) -> DataFrame:
    """Write every document's BPE ids as grammar-compressed shards and report what they hold.

    The shards go to ``location``, by default a new folder in the session's shared storage. The
    report is read back from them: start, length and checksum of each document's ids, with the
    id 0 at its end.
    """
    tokenizer = bpe.read_vocabulary(tokenizer_file(BPE_FILE, tokenizers))
    location = location or storage.new_location(spark, "token_ids")

    def encode(texts):
        return bpe.library_encoder(tokenizer).encode_all(texts)

    grammar.write(_read(spark, folder, "documents"), location, encode, end_id=0)
    return grammar.read(spark, location, F.crc32("packed_ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or through others."""
    return similarity.near_duplicates(_read(spark, folder, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item, with the items and the longest passage."""
    return decontamination.contaminated(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter of the ids."""
    documents = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(documents.where(~held_out))
    texts = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return language.identify(texts, model).select("doc_id", "held_out", "lang_pred", "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the explicit rules, else by what its redirects and canonical links lead to."""
    crawled = _read(spark, folder, "pages")
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    judged = urls.judge(crawled.select("page_id", "url"), rules, urls.page_links(crawled))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def documents_without_personal_data(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced by consistent surrogates.

    Without a ``key`` a new one is drawn, and nobody can repeat or undo the replacement later.
    """
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    return pii.replace_personal_data(documents, key or secrets.token_hex(32))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every crawled page, without what surrounds the article."""
    texts = pages.extract(_read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every vector whose id is divisible by 20."""
    return neighbours.nearest(_read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def repeated_word_runs(documents: DataFrame) -> DataFrame:
    """Number, strongest and digests of the runs of repeated words in each document.

    The strongest run has the greatest length for its period; of equal ones the first counts, then
    the one with the shortest period. ``runs_sha256`` is taken over a line for each run,
    ``collapsed_sha256`` over the text without the repeats.
    """
    ship_package(documents.sparkSession)
    stronger = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(stronger(run, best), run).otherwise(best))
    line = lambda run: F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period")))
    found = periodic.collapse_runs(documents.select("doc_id", "text")).withColumn("best", strongest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are in their words, and the terms each of them prefers."""
    return divergence.audit(_read(spark, folder, "documents"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is running text once its menus, notices and other bad lines are gone."""
    judged = line_quality.judge(_read(spark, folder, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
