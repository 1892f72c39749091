"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) on DataFrames.

Each byte is coded as eight binary decisions, most significant bit first. Each decision has a context tree
over the preceding bytes, in which every node mixes its own Krichevsky-Trofimov (KT) estimate equally with the
product of its children. For fixed counts, the code length of a byte depends only on its *n-gram*:
the byte and its context, packed into one integer with the oldest byte least significant.

The trees are weighted bottom-up in tiers of two depths. This limits each context to 65,536
n-grams per tier regardless of corpus size, and the full model never has to fit on one machine.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.llm.frames import salted_join, staged
from pulsemart.llm.texts import get_text_buffers
from pulsemart.operators.skew import get_shuffle_partitions

MAX_DEPTH = 6
# This byte never occurs in valid UTF-8. It pads the context before a text and serves as the end-of-text symbol.
BOUNDARY_BYTE = 0xFF

_DEPTHS_PER_TIER = 2
_GRAMS_PER_SHARD = 100_000
_BITS = range(8)


def extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-gram of every byte and end-of-text symbol, along with each text's offsets into the n-grams."""
    data, offsets = get_text_buffers(texts)
    # Separate texts with ``depth + 1`` boundary bytes: one end-of-text symbol plus the next text's initial context.
    padded = np.pad(
        np.insert(data, np.repeat(offsets[1:], depth + 1), BOUNDARY_BYTE),
        (depth, 8),
        constant_values=BOUNDARY_BYTE,
    )
    windows = np.ndarray(len(padded) - depth - 8, "<i8", padded, strides=(1,)) & (
        256 ** (depth + 1) - 1
    )
    ends = offsets[1:] + np.arange(len(texts)) * (depth + 1)
    ngrams = np.delete(windows, (ends[:, None] + np.arange(1, depth + 1)).ravel())
    return pa.array(ngrams), offsets + np.arange(len(offsets))


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute each n-gram's code length in ``bits`` from distinct (unit: n-gram, count) rows. Counts may be 0."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH} bytes")
    ngrams = staged(counts, "grams")
    n_shards = max(get_shuffle_partitions(ngrams), ngrams.count() // _GRAMS_PER_SHARD)
    ngrams = ngrams.withColumns({f"evidence_{bit}": F.lit(0.0) for bit in _BITS})
    tiers = []
    for tier_depth in range(depth, -1, -_DEPTHS_PER_TIER):
        depths = range(tier_depth, max(tier_depth - _DEPTHS_PER_TIER, -1), -1)
        tiers.append(
            staged(
                _compute_tier_weights(ngrams, depths, tier_depth == depth, n_shards),
                "context-tier",
            )
        )
        sums = [F.sum(name).alias(name) for name in ngrams.drop("unit").columns]
        ngrams = tiers[-1].groupBy(_parent_ngram().alias("unit")).agg(*sums)

    mixture = tiers.pop()
    while tiers:
        mixture = _extend_mixture(mixture, tiers.pop())
    return mixture.select(
        "unit",
        sum(-F.log2(F.col(f"mixed_{bit}").cast("double")) for bit in _BITS).alias(
            "bits"
        ),
    )


def _parent_ngram() -> Column:
    """Return the n-gram with the context bytes handled by its tier removed."""
    return F.shiftright("unit", 8 * _DEPTHS_PER_TIER)


def _compute_tier_weights(
    ngrams: DataFrame, depths: range, has_leaves: bool, n_shards: int
) -> DataFrame:
    """Compute mixture terms per n-gram and bit: probability = ``mixed`` + ``passed`` * the deeper tiers' probability.

    ``evidence`` is the log weighted probability of the tier's top nodes, each stored on only one of its n-grams.
    """
    top_context = F.shiftright("unit", 8 * (len(depths) - 1)).bitwiseAND(
        256 ** depths[-1] - 1
    )
    dtypes = {"evidence": "double", "mixed": "float", "passed": "float"}
    fields = [
        "unit bigint",
        "count bigint",
        *[f"{name}_{bit} {dtype}" for name, dtype in dtypes.items() for bit in _BITS],
    ]
    compute_weights = partial(
        _compute_shard_weights, depths=depths, has_leaves=has_leaves
    )
    shards = ngrams.withColumn(
        "shard", F.pmod(F.xxhash64(top_context), F.lit(n_shards))
    ).groupBy("shard")
    return shards.applyInArrow(lambda shard: compute_weights(shard), ", ".join(fields))


def _extend_mixture(mixture: DataFrame, tier: DataFrame) -> DataFrame:
    """Extend ``mixture``, which covers the root down to the parent tier, to include ``tier``."""
    names = [f"{name}_{bit}" for name in ("mixed", "passed") for bit in _BITS]
    parents = mixture.select(
        F.col("unit").alias("parent"),
        *[F.col(name).alias(f"upper_{name}") for name in names],
    )
    return salted_join(
        tier.select("unit", _parent_ngram().alias("parent"), *names),
        parents,
        ["parent"],
    ).selectExpr(
        "unit",
        *[
            f"upper_mixed_{bit} + upper_passed_{bit} * mixed_{bit} AS mixed_{bit}"
            for bit in _BITS
        ],
        *[f"upper_passed_{bit} * passed_{bit} AS passed_{bit}" for bit in _BITS],
    )


def _compute_shard_weights(
    shard: pa.Table, depths: range, has_leaves: bool
) -> pa.Table:
    ngram = shard["unit"].to_numpy()
    count = shard["count"].to_numpy()
    symbol, context = np.divmod(ngram, 256 ** depths[0])
    columns = {"unit": ngram, "count": count}
    for bit in _BITS:
        is_one = symbol >> (7 - bit) & 1
        prefix_bits = symbol >> (8 - bit)
        evidence = shard[f"evidence_{bit}"].to_numpy()
        mixed = np.zeros(len(ngram))
        passed = np.ones(len(ngram))
        for level in range(len(depths)):
            node, _ = pd.factorize((context >> 8 * level) << 8 | prefix_bits)
            total = np.bincount(node, count)
            ones = np.bincount(node, count * is_one)
            log_kt = (
                _log_gamma(ones + 0.5)
                + _log_gamma(total - ones + 0.5)
                - _log_gamma(total + 1)
                - math.log(math.pi)
            )
            if has_leaves and not level:
                log_weighted, kt_weight = log_kt, 1.0
            else:
                log_sum = np.logaddexp(log_kt, np.bincount(node, evidence))
                log_weighted = log_sum - math.log(2)
                kt_weight = np.exp(log_kt - log_sum)[node]
            estimate = (np.where(is_one, ones[node], (total - ones)[node]) + 0.5) / (
                total[node] + 1
            )
            mixed = kt_weight * estimate + (1 - kt_weight) * mixed
            passed = (1 - kt_weight) * passed
            # Node ids are assigned in order of appearance, so the running maximum rises at each node's first n-gram.
            evidence = np.where(
                np.diff(np.maximum.accumulate(node), prepend=-1),
                log_weighted[node],
                0.0,
            )
        columns[f"evidence_{bit}"] = evidence
        columns[f"mixed_{bit}"], columns[f"passed_{bit}"] = mixed.astype(
            np.float32
        ), passed.astype(np.float32)
    return pa.table(columns)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.array([math.lgamma(value) for value in uniques])[codes]
