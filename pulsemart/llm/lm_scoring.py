"""Document likelihood under language models of the corpus: context-tree weighting and a unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.blocks import (
    BLOCK_BYTES,
    count_units,
    assign_blocks,
    sum_unit_scores,
)
from pulsemart.llm.context_trees import compute_code_lengths, extract_ngrams
from pulsemart.llm.frames import staged
from pulsemart.llm.texts import split_words

DEFAULT_DEPTH = 5


def score_documents(
    documents: DataFrame,
    trains: Column,
    depth: int = DEFAULT_DEPTH,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``trains`` is true and score the full text of every row, after ASCII lowercasing.

    Each output row has the id, ``held_out``, and:
    - from context trees over the previous ``depth`` bytes: ``score``, the log10 probability of the text and its
      end marker; ``n_bytes``, including the end marker; and the code length in ``bits_per_byte``;
    - from add-one smoothed unigrams over the words and one end token: ``n_tokens``, ``n_known`` (seen in training),
      ``train_tokens`` and the log10 probability ``base_score``.

    Counts are not pruned. Training rows are scored with their own counts included, so only compare them with
    each other. Null text is treated as empty, so only its end marker is scored. With no training rows, every byte
    costs 8 bits. Null ids are preserved, duplicate rows are each counted and scored, other columns are ignored,
    and empty input gives empty output.
    """
    blocks = assign_blocks(
        documents.select(id_column, text_column, trains).toDF("id", "text", "trains"),
        block_bytes,
    )
    row_metadata = blocks.select(
        "row", F.col("id").alias(id_column), (~F.col("trains")).alias("held_out")
    )
    return (
        row_metadata.join(_unigram_scores(blocks), "row")
        .join(_context_tree_scores(blocks, depth), "row")
        .drop("row")
    )


def _context_tree_scores(blocks: DataFrame, depth: int) -> DataFrame:
    ngram_extractor = partial(_lower_case_ngrams, depth=depth)
    counts = count_units(blocks, ngram_extractor, "bigint")
    code_lengths = staged(
        compute_code_lengths(_aggregate_corpus_counts(counts), depth), "code-lengths"
    )
    return staged(
        sum_unit_scores(blocks, ngram_extractor, counts, code_lengths),
        "context-tree-scores",
    ).select(
        "row",
        (F.col("bits") * -math.log10(2)).alias("score"),
        F.col("n_units").alias("n_bytes"),
        (F.col("bits") / F.col("n_units")).alias("bits_per_byte"),
    )


def _unigram_scores(blocks: DataFrame) -> DataFrame:
    counts = count_units(blocks, _lower_case_words, "string")
    vocabulary = staged(_aggregate_corpus_counts(counts), "vocabulary")
    n_end_tokens = blocks.filter("trains").count()
    n_words, n_distinct = vocabulary.agg(
        F.sum("count"), F.count_if(F.col("count") > 0)
    ).first()
    train_tokens = (n_words or 0) + n_end_tokens
    vocab_size = n_distinct + min(n_end_tokens, 1)

    word_scores = vocabulary.selectExpr(
        "unit", "log10(count + 1) AS log_count", "double(count > 0) AS known"
    )
    n_tokens = F.col("n_units") + 1
    log_total = math.log10(train_tokens + vocab_size + 1)
    return staged(
        sum_unit_scores(blocks, _lower_case_words, counts, word_scores),
        "unigram-scores",
    ).select(
        "row",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("bigint") + min(n_end_tokens, 1)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (
            F.col("log_count") + math.log10(n_end_tokens + 1) - n_tokens * log_total
        ).alias("base_score"),
    )


def _aggregate_corpus_counts(block_counts: DataFrame) -> DataFrame:
    return block_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def _lower_case_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    return extract_ngrams(pc.ascii_lower(texts), depth)


def _lower_case_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return words.strings().cast(pa.string()), words.bounds
