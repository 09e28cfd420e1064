"""The operators applied to stored tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesight.llm.decontamination import find_leaks
from salesight.llm.jaccard_join import similar_groups
from salesight.llm.line_dedup import drop_repeated_lines
from salesight.llm.mixing import cyclic_weights, mix_plan
from salesight.llm.quality_classifier import score_documents
from salesight.llm.quality_rules import judge_documents
from salesight.llm.site_style_tree import extract_main_text
from salesight.llm.suffix_dedup import drop_repeated_strings
from salesight.llm.token_codec import read_tokens, write_tokens
from salesight.llm.url_filter import Rule, judge_urls
from salesight.session import ensure_checkpoint_dir, new_run_id
from salesight.sources.tables import read_table


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped as repeats, and the digest of what is kept."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words a mix of 1.5 times the corpus takes of it, by source weights
    5, 2, 1 in turn and at most two epochs."""
    plan = mix_plan(read_table(spark, folder, "documents"), cyclic_weights((5, 2, 1)))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def token_table(docs: DataFrame) -> DataFrame:
    """Per document, read back from a freshly written token table: where its ids start, how
    many there are and their checksum."""
    spark = docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/tokens-{new_run_id()}"
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written in document order and read back."""
    return token_table(read_table(spark, folder, "documents"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of all documents, and which of them the fitted rules keep."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("anomaly")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of all documents; from 0.7 on a document counts as good."""
    scored = score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in benchmark passages, and the digest of the items' ids."""
    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word runs."""
    return similar_groups(read_table(spark, folder, "documents"), n=4, percent=85)


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes removed as repeats of 100 bytes or more, and the digest of the rest."""
    kept = drop_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


#: Site sections to block or allow whatever their names say.
URL_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to fetch, by rules and by the words of their urls."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select(F.regexp_replace("html", r"<[^<>]*>", " ").alias("text"))
    return judge_urls(pages, texts, URL_RULES)
