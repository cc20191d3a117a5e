"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a table that is stored before
the next one starts, so a failure costs one stage.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.llm import importance, mixing, packing, quality_rules, simhash
from ledgerwatch.llm.common import read_table, stored
from ledgerwatch.llm.queries import LANGUAGE_WEIGHTS, tokenizer_path, tree_levels

#: The mix draws no document twice, and leaves out this share of all tokens to come closer to the target weights.
LEFT_OUT = 0.1


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what importance resampling selects."""
    target = read_table(spark, folder, "labels").where("quality = 1")
    return importance.resample(docs, target).apply(docs).select("row.*")


def quality_rule_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep what the learned rules accept."""
    rules = quality_rules.learn_from(docs, read_table(spark, folder, "labels"))
    return quality_rules.judge(docs, rules).where("kept").select("row.*")


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents towards the target weights, none twice."""
    return mixing.mix(docs, tree_levels(), {"language": LANGUAGE_WEIGHTS}, share=1 - LEFT_OUT, max_epochs=1).select("row.*")


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rule_filter),
    ("near-duplicate removal", near_duplicate_filter),
    ("source mixing", source_mix),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
