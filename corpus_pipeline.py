"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. ``run`` writes every
stage's result below the shared checkpoint folder and reads it back, so a lost
executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow.llm import near_duplicates, packing, quality_classifier, quality_rules, secret_scan
from sirenflow.llm.queries import WORD_VOCABULARY, trained_field
from sirenflow.llm.storage import stored, table, tokenizer_file


def quality_rules_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the count rules or are mostly boilerplate."""
    return quality_rules.keep_passing(docs, trained_field(spark, data_dir))


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose lines are probably bad.

    The field learns from the whole documents table: among ``docs`` few bad
    examples are left.
    """
    return quality_classifier.keep_good(docs, trained_field(spark, data_dir))


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def secrets_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets in the texts."""
    return secret_scan.mask_secrets(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and place their pieces in training sequences."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file(WORD_VOCABULARY)))


STAGES = [
    ("quality rules", quality_rules_stage),
    ("quality classifier", quality_classifier_stage),
    ("near duplicates", near_duplicates_stage),
    ("secret scan", secrets_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the placed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
