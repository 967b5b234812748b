"""One function of (spark, folder) for each operator, over the folder's whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylytics.llm import (byte_bpe, domain_mixing, exact_copies, graded_quality, ranked_search, repeated_lines,
                            repeated_passages, similar_sets, target_resampling, vector_search, warc)
from staylytics.session import new_run_folder

#: Wanted share of tokens by language.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}


def ranks_path() -> str:
    """Rank file of the byte-level BPE vocabulary in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents connected by four-word shingle sets at least 85 % alike."""
    return similar_sets.similar_groups(_documents(spark, sf_dir), width=4, percent=85)


def lines_kept(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line counts and a digest of each document without lines that five documents share."""
    kept = repeated_lines.drop_repeated_lines(_documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which exact copy of each document stays."""
    return exact_copies.exact_copies(_documents(spark, sf_dir))


def passages_kept(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and a digest of each document without passages that occur earlier."""
    kept = repeated_passages.remove_repeated_passages(_documents(spark, sf_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    ids = byte_bpe.with_token_ids(_documents(spark, sf_dir).select("doc_id", "text"), ranks_path())
    return byte_bpe.with_decoded_text(ids, ranks_path()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of each document and whether it is more likely good and clean than not."""
    docs = _documents(spark, sf_dir).select("doc_id", "text")
    grades = graded_quality.grades_of_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    graded = graded_quality.with_grades(docs, graded_quality.train_grades(docs, grades, top=2))
    return graded.select("doc_id", "expected_grade", "top_chance", (F.col("top_chance") >= 0.5).alias("kept"))


def language_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of the documents that were reviewed, as their domain."""
    return docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", F.col("lang").alias("domain"))


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rate at which each document enters a mix of languages with the target weights."""
    docs = _documents(spark, sf_dir)
    labelled = language_domains(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return domain_mixing.mixed(docs, labelled, LANGUAGE_WEIGHTS)[0]


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records with their payloads' digests."""
    path = f"{new_run_folder(spark, 'warc')}/archives"
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    warc.write_warc(warc.mark_revisits(pages).select(
        F.coalesce(name("page_id"), F.lit("urn:page:")).alias("record_id"), "record_type", F.col("url").alias("target_uri"),
        name("refers_to").alias("refers_to"), F.lit("2024-01-01T00:00:00Z").alias("date"), "payload"), path)
    number = lambda c: F.expr(f"try_cast(substr({c}, 10) as bigint)")
    return warc.measured(warc.read_warc(spark, path)).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five most similar embeddings of every fiftieth one, searched among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.best_documents(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def documents_like_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a twentieth of the documents by their likeness to the benchmark texts."""
    return target_resampling.resampled(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
