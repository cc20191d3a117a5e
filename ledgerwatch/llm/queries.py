"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, folder) and works on whole tables.  The tokenizer's
folder comes from the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import alignment, importance, lexical_search, licences, line_dedup, mixing, packing, quality_rules, sharding, simhash, token_files, toxicity, vector_search
from ledgerwatch.llm.common import read_table
from ledgerwatch.session import new_work_dir

TOXIC_SCORE = 0.7
LANGUAGE_WEIGHTS = {"en": 2.0}
LONG_TEXT = 8000


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tree_levels() -> dict[str, Column]:
    """Domain, language and source of a document; long texts and short ones are the domains."""
    return {"domain": F.when(F.length("text") >= LONG_TEXT, "long").otherwise("short"), "language": F.col("lang"), "source": F.col("source")}


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling keeps, with documents of good quality as the target."""
    docs = read_table(spark, folder, "documents")
    chosen = importance.resample(docs, read_table(spark, folder, "labels").where("quality = 1"))
    return chosen.apply(docs).select("row.doc_id", F.col("weight").alias("log_weight"), F.lit(True).alias("kept"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read every document back from them."""
    docs = read_table(spark, folder, "documents")
    return token_files.read_token_files(token_files.write_token_files(docs, new_work_dir(spark, "tokens"), tokenizer_path()))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """As many tokens as the corpus has, English counting twice among the languages of a domain."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), tree_levels(), {"language": LANGUAGE_WEIGHTS})
    return mixed.select("row.doc_id", "row.lang", "row.source", "tokens", "epoch")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path())


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return (sharding.shard(read_table(spark, folder, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents name."""
    return licences.scan(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned without the third of the documents held out for testing."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= TOXIC_SCORE, 1).otherwise(0)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and the verdict of rules learned from the quality labels."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.learn_from(docs, read_table(spark, folder, "labels"))
    s = F.col("statistics")
    return quality_rules.judge(docs.select("doc_id", "text"), rules).select(
        "row.doc_id", *[s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        quality_rules.base_failed(s).alias("base_failed"), "kept")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment between two tokenizers, with the corpus counts of its linked id pairs."""
    aligned = alignment.align_documents(read_table(spark, folder, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test items."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, those dropped because three or more documents share them, and the digest of what stays."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
