"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact tiled comparison of the fingerprints.

The difference between the popcounts of two fingerprints is a lower bound on their Hamming distance,
and the same holds for each lane (contiguous range of bits). Distinct fingerprints are therefore
partitioned into tiles by their per-lane popcounts. Tile pairs whose popcounts differ by more than
the radius in total are pruned; all others are compared exhaustively with XOR and popcount. Larger
corpora use more lanes, which prunes a larger share of the pairs and never changes the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.components import connected_components
from pulsemart.llm.frames import document_key, salted_join, staged, unique_column_name
from pulsemart.llm.texts import (
    sizes_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    sum_segments,
    split_words,
)

SHINGLE_WORDS = 3
RADIUS = 3
TILE_ROWS = 4_096

_SEED = 42
# A cell id packs the popcounts of all lanes into one integer, one digit per lane.
_MAX_LANES = 12
# Comparisons per chunk, sized to fit in the CPU cache.
_MAX_CHUNK_CELLS = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    Shingles are ASCII-lowercased, space-joined word n-grams, weighted by frequency; a text shorter than
    ``shingle_words`` is a single shingle. A bit is set if it is set in over half of their XXH64 hashes.
    A null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return apply_text_udf(
        text,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )["fingerprint"]


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Null and blank texts are
    matched like any other. Duplicate rows are preserved, a null id is the ``component_id`` only if the
    group has no other id, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _fingerprint_documents(
        documents, shingle_words, id_column, text_column
    )
    groups = _get_component_representatives(fingerprints, radius, tile_rows)
    return salted_join(
        fingerprints, groups.drop("count"), ["fingerprint"], sizes=groups
    ).select(
        F.col("document.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_rows: int = TILE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id, with all its columns, in each ``find_near_duplicate_groups`` group.

    Ties on id are broken by the text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    groups = _get_component_representatives(
        _fingerprint_documents(documents, shingle_words, id_column, text_column),
        radius,
        tile_rows,
    )
    key_column = unique_column_name(documents, "_document")
    rank_column = unique_column_name(documents, "_copy")
    keyed = documents.withColumn(key_column, document_key(id_column, text_column))
    ranked = keyed.withColumn(
        rank_column,
        F.row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    )
    representatives = groups.select("first").distinct()
    return (
        ranked.filter(F.col(rank_column) == 1)
        .join(
            representatives, F.col(key_column) == representatives["first"], "left_semi"
        )
        .drop(key_column, rank_column)
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build edges (a, b) over distinct ``fingerprint`` values with the same components as all pairs within ``radius``.

    Each tile pair emits only a spanning forest, so a dense group yields far fewer edges than it has pairs.
    """
    if radius < 0 or tile_rows < 1:
        raise ValueError(
            "The radius may not be negative, and a tile needs at least one row"
        )
    widths = _choose_lane_widths(fingerprints.count(), tile_rows)
    base = max(widths) + radius + 1
    tiles = staged(
        _build_tiles(fingerprints, _build_cell_id(widths, base), tile_rows), "tiles"
    )

    cell_offsets = sorted(
        {
            offset
            for offset in _iter_neighbor_cell_offsets(len(widths), base, radius)
            if offset >= 0
        }
    )
    tile_ids = tiles.select("tile")
    probes = tile_ids.select(
        F.col("tile").alias("left_tile"),
        F.explode(F.lit(np.array(cell_offsets))).alias("step"),
    )
    pairs = probes.join(
        tile_ids, F.col("left_tile.cell") + F.col("step") == F.col("tile.cell")
    )
    pairs = pairs.filter("left_tile <= tile").select(
        "left_tile", F.col("tile").alias("right_tile")
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            tiles.toDF(f"{side}_tile", side).hint("merge"), f"{side}_tile"
        )
    return pairs.select("left", "right").mapInArrow(
        partial(_compare_tiles, radius=radius), "a bigint, b bigint"
    )


def _fingerprint_documents(
    documents: DataFrame, shingle_words: int, id_column: str, text_column: str
) -> DataFrame:
    fingerprints = documents.select(
        document_key(id_column, text_column), fingerprint(text_column, shingle_words)
    )
    return staged(fingerprints.toDF("document", "fingerprint"), "fingerprints")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict[str, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    offsets = sizes_to_offsets(n_shingles)
    text_ids = offsets_to_segment_ids(offsets)
    start_words = np.arange(offsets[-1]) + (words.bounds - offsets)[text_ids]
    end_words = np.minimum(start_words + shingle_words, words.bounds[text_ids + 1])

    byte_ranges = map(
        slice,
        words.starts[start_words].tolist(),
        (words.starts[end_words] - 1).tolist(),
    )
    shingles = map(words.data.tobytes().__getitem__, byte_ranges)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)),
        np.uint64,
        len(start_words),
    ).view(np.int64)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(64):
        fingerprints |= (
            2 * sum_segments(hashes >> bit & 1, offsets) > n_shingles
        ).astype(np.int64) << bit
    return {"fingerprint": fingerprints}


def _get_component_representatives(
    fingerprints: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return each distinct fingerprint's document ``count`` and its component's smallest document key as ``first``."""
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("count"), F.min("document").alias("own_first")
    )
    distinct = staged(distinct, "distinct-fingerprints")
    components = connected_components(
        build_fingerprint_edges(distinct, radius, tile_rows)
    ).toDF("fingerprint", "component")
    representatives = (
        distinct.join(components, "fingerprint")
        .groupBy("component")
        .agg(F.min("own_first").alias("first"))
    )
    joined = distinct.join(
        salted_join(components, representatives, ["component"]), "fingerprint", "left"
    )
    return staged(
        joined.select(
            "fingerprint", "count", F.coalesce("first", "own_first").alias("first")
        ),
        "groups",
    )


def _choose_lane_widths(n_fingerprints: int, tile_rows: int) -> list[int]:
    """Return the widths of the fewest lanes for which a random fingerprint's cell is expected to fit in one tile."""
    for n_lanes in range(1, _MAX_LANES + 1):
        widths = [(64 + lane) // n_lanes for lane in range(n_lanes)]
        if (
            n_fingerprints
            * math.prod(math.comb(2 * width, width) / 4**width for width in widths)
            <= tile_rows
        ):
            break
    return widths


def _build_cell_id(widths: list[int], base: int) -> Column:
    cell_id = F.lit(0).cast("bigint")
    for low, high in pairwise(sizes_to_offsets(widths).tolist()):
        cell_id = cell_id * base + F.bit_count(
            F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)
        )
    return cell_id


def _iter_neighbor_cell_offsets(n_lanes: int, base: int, radius: int) -> Iterator[int]:
    """Yield the cell id offsets for every change of the lane popcounts by at most ``radius`` in total."""
    if n_lanes == 0:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        yield from (
            delta + base * offset
            for offset in _iter_neighbor_cell_offsets(
                n_lanes - 1, base, radius - abs(delta)
            )
        )


def _build_tiles(fingerprints: DataFrame, cell_id: Column, tile_rows: int) -> DataFrame:
    """Return (tile, fingerprints) rows. An oversized cell is hash-partitioned into as many tiles as it needs."""
    with_cells = fingerprints.select("fingerprint", cell_id.alias("cell"))
    cell_sizes = staged(with_cells.groupBy("cell").count(), "cells")
    bucket = F.pmod(
        F.xxhash64("fingerprint"), F.ceil(F.col("count") / tile_rows)
    ).alias("part")
    tiles = salted_join(with_cells, cell_sizes, ["cell"], sizes=cell_sizes).groupBy(
        F.struct("cell", bucket).alias("tile")
    )
    return tiles.agg(F.collect_list("fingerprint").alias("fingerprints"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            src, dst = _find_close_pairs(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
            if (is_distinct := src != dst).any():
                yield pa.record_batch(
                    list(_build_spanning_forest(src[is_distinct], dst[is_distinct])),
                    ["a", "b"],
                )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    rows = left.view(np.uint64)[:, None]
    columns = right.view(np.uint64)
    chunk_rows = max(1, _MAX_CHUNK_CELLS // len(right))
    matches = [
        np.flatnonzero(
            np.bitwise_count(rows[start : start + chunk_rows] ^ columns) <= radius
        )
        + start * len(right)
        for start in range(0, len(left), chunk_rows)
    ]
    left_indices, right_indices = np.divmod(np.concatenate(matches), len(right))
    return left[left_indices], right[right_indices]


def _build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from the smallest node of each connected component to every other node in it."""
    nodes = np.union1d(src, dst)
    src = np.searchsorted(nodes, src)
    dst = np.searchsorted(nodes, dst)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return nodes[root[is_child]], nodes[is_child]
