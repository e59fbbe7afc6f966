"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept, written as Parquet.  The
filtering stages return the columns of ``documents``; the last one lists where
every piece of the remaining documents lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import rules, simhash, toxicity
from stratus.llm.queries import FINGERPRINT_RADIUS, LEAST_SCORE, SHINGLE_WORDS, pack_documents, table
from stratus.session import materialize


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or that the isolation forest finds odd; null texts go too."""
    counts = materialize(docs.select("doc_id", rules.rule_counts("text").alias("counts")), "rule-counts")
    model = rules.fit_rules(counts, table(spark, sf_dir, "labels"))
    return docs.filter(model.kept_texts("text"))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return docs.withColumn("__found", model.column("text")).filter(F.col("__found.score") < LEAST_SCORE).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, SHINGLE_WORDS, FINGERPRINT_RADIUS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_well_formed),
    ("toxicity", keep_civil),
    ("near duplicates", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
