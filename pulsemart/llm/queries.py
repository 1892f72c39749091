"""Queries that run each operator with production parameters on a full table in the data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemart.llm import (
    decontamination,
    html_text,
    line_dedup,
    lm_scoring,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
)
from pulsemart.llm.tables import read_table, read_texts


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 1,024-token sequences, with a checksum instead of token ids."""
    return packing.pack_pieces(
        packing.split_into_pieces(read_texts(spark, data_dir)).drop("token_ids")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum scores over those items."""
    items = decontamination.split_question_answer(
        read_table(spark, data_dir, "benchmark")
    )
    leaks = decontamination.find_leaks(read_texts(spark, data_dir), items).filter(
        "contaminated"
    )
    score_columns = ("bm25_share", "question_overlap", "answer_overlap")
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *[F.max(name).alias(name) for name in score_columns],
    )
    doc_ids = read_table(spark, data_dir, "documents").select("doc_id")
    item_ids = F.coalesce("item_ids", F.array().cast("array<bigint>"))
    return doc_ids.join(
        leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    ).select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        F.concat_ws(",", item_ids.cast("array<string>")).alias("items"),
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in score_columns],
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines, and the removed line count."""
    deduplicated = line_dedup.dedup_lines(
        read_texts(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        F.size("removed_lines").cast("bigint").alias("n_removed_lines"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under context-tree and unigram models trained on 6/7 of the corpus."""
    return lm_scoring.score_documents(
        read_texts(spark, data_dir), trains=~_is_in_fold(2, of=7)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text of each page."""
    extracted = html_text.extract_main_text(read_texts(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", F.col("n_chars").cast("bigint"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base and standard policy results, failure bitmask and quality metrics."""
    rule_results = quality_rules.apply_policy(
        quality_rules.evaluate_rules(read_texts(spark, data_dir))
    )
    leading_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rule_results.select(
        "doc_id",
        *leading_columns,
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "policy",
        "failure_bits",
        "failed_rules",
        *[name for name in quality_rules.METRIC_COLUMNS if name not in leading_columns],
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per policy and rule, the documents that fail the rule, fail only that rule, or would pass without it."""
    return quality_rules.compute_rule_ablations(
        quality_rules.evaluate_rules(read_texts(spark, data_dir))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, with a third of the labels held out from training."""
    documents = read_texts(spark, data_dir)
    is_held_out = _is_in_fold(1, of=3)
    model = quality_classifier.train_classifier(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scored = quality_classifier.score_quality(documents, model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
