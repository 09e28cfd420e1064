"""The corpus pipeline: from raw documents to token ids, one operator after the other.

Each stage takes the session, the documents that its predecessor kept and the folder of
the stored tables, and returns the documents that go on; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesight.llm.decontamination import clean_documents
from salesight.llm.jaccard_join import one_per_group
from salesight.llm.mixing import cyclic_weights, mixed_documents
from salesight.llm.quality_rules import accepted_documents
from salesight.llm.queries import token_table
from salesight.llm.storage import staged
from salesight.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return accepted_documents(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs, cyclic_weights((5, 2, 1)))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids."""
    return token_table(docs)


STAGES = [("quality_rules", quality_rules), ("near_duplicates", near_duplicates),
          ("decontamination", decontamination), ("mixing", mixing), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
