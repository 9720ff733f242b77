"""Ready-made runs of the corpus operators over a folder of tables.

Each takes (spark, tables) and reads documents, pages or benchmark as Parquet from that folder.
The tokenizer's folder is the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontaminate, language_id, licenses, line_dedup, packing, quality, quality_model, simhash, substring_dedup, token_counts,
    vector_codes, warc)
from ledgerlens.llm.shared import new_path


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page to WARC archives and read them back: size, digest and kind of each capture."""
    path = new_path(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{tables}/pages.parquet"), path)
    facts = warc.payload_facts(warc.read_captures(spark, path))
    return facts.select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.regexp_extract("refers_to", r":([^:>]+)>$", 1).try_cast("long").alias("refers_to"))


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and which items they come from."""
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    found = decontaminate.find_contamination(documents(spark, tables), benchmark)
    n_hit = decontaminate.hit_words(found)
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens in sequences of 1,024."""
    return packing.pack_documents(documents(spark, tables), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and component of every document."""
    found = simhash.near_duplicates(documents(spark, tables))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, and how much of it fits into 512 tokens."""
    counted = token_counts.count_prefix_tokens(documents(spark, tables), tokenizer_path(), budget=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "fitting_chars")


def without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many words repeat passages of earlier documents, and a digest of the rest."""
    kept = substring_dedup.remove_repeated_passages(documents(spark, tables))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the multi-line chunks that an earlier one has."""
    left = line_dedup.without_repeated_chunks(documents(spark, tables))
    return left.select("row.doc_id", "text", "n_lines", "n_removed")


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language_id.identify_languages(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the base rules and lies within its group."""
    found = quality.quality_verdicts(documents(spark, tables))
    return found.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "distance")


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The license notices that documents contain."""
    return licenses.scan_licenses(documents(spark, tables))


def vector_codes_of_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of 16 parts for every embedding, with their errors."""
    return vector_codes.compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    found = quality_model.score_quality(docs, quality_model.train(docs, labels))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
