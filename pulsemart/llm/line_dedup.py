"""Corpus-wide deduplication of exact and near-duplicate lines, using only DataFrame operations.

Lines with the same normalised text form one *variant*. Two variants share an edge if their edit similarity
meets the threshold. Candidate pairs come from two kinds of locality-sensitive hashing (LSH) buckets:

- SimHash fingerprints within a Hamming radius match on some blocks of bits (Manku, Jain and Das Sarma, 2007).
- A single changed word often moves a fingerprint outside that radius. Similar lines still share many character
  n-grams, so they are very likely to match on a band of two MinHash values (Broder, 1997).

Unrelated lines also share common n-grams, but rarely at the same position and followed by the same characters.
Band keys include both position and context, which keeps buckets small in a large corpus.

A cluster of near-duplicates has far more edges than it needs to be connected. Each variant is therefore
first verified against one candidate per bucket, and only pairs still in different components are then
compared exhaustively. The connected components are the same as if every candidate pair had been verified.

Lines that share a passage are usually candidates for each other but rarely similar. The remaining pairs are
therefore never materialised: lines are compared within the grid cells of their bucket, and only edges are emitted.
"""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.components import connected_components, relabel_components
from pulsemart.llm.edit_distance import within_edit_distance
from pulsemart.llm.frames import (
    MAX_HOT_KEYS,
    document_key,
    salted_join,
    staged,
    unique_column_name,
    with_lookup,
)
from pulsemart.operators.skew import get_shuffle_partitions
from pulsemart.sources.folders import temporarily

# A run of Unicode letters, marks and digits. The middle term is only a fast path for ASCII letters.
_WORD = r"[\p{L}\p{M}\p{N}][a-z]*+[\p{L}\p{M}\p{N}]*+"
# Words already separated by single spaces are extracted as one match.
_WORDS = f"{_WORD}(?: {_WORD})*+"
# SimHash keys are sized so that about this many unrelated variants collide in a bucket.
_RANDOM_COLLISION_ROWS = 64
_CROWDED_BUCKET_ROWS = 1_500
# Buckets are split into parts of about this many variants.
_PART_ROWS = 128
# A bucket of unconnected variants gets one grid cell per this many rows, up to one cell per task.
_ROWS_PER_CELL = 32
# Buckets are searched in batches, each of which releases its shuffle files before the next starts.
_BUCKET_ROWS_PER_BATCH = 1_500_000
_MIN_KEYS_PER_BATCH = 3
# Limits the size of each task's hash table when building sketches.
_VARIANTS_PER_TASK = 8_000
# Selects bits 0 and 32, so that a single sum counts two hash bits at once.
_PACKED_COUNTER_MASK = 1 << 32 | 1

# N-grams are hashed into bins (Li, Owen and Zhang, 2012), so each contributes to only a few MinHash values.
_BINS, _HASHES_PER_BIN = 6, 16
# Adjacent hash functions often select the same n-gram, so bands step through them with this stride.
_HASH_STEP = 7
# Lines with an n-gram size up to this have too few n-grams to partition, so every bin gets all of them.
_UNPARTITIONED_GRAM_SIZE = 3
# MinHash value layout, from high to low bits: the n-gram's rank, its context hash, and its position in the line.
_CONTEXT_BITS, _PLACE_BITS = 10, 6
_RANK_SHIFT = _CONTEXT_BITS + _PLACE_BITS
# Positions are quantised into zones of a third of the line. Each MinHash value uses its own zone boundaries.
_NUM_ZONES = 3
# In a very short line, a single edit can shift an n-gram by more than a third of the line.
_MIN_ZONE_CHARS = 16
# Bucket rows carry a 4-bit hash of each rank, called a mark. The marks of an empty bin are zero.
_MARK_COLUMNS = [f"marks_{bin_index}" for bin_index in range(_BINS)]
_SKETCH_COLUMNS = ["variant", "fingerprint", "length", *_MARK_COLUMNS]
_LOWER_BITS = 0x7777777777777777
_SIGN_BIT = -(2**63)
# Lines with a fifth of their words replaced share about half of all their n-grams, nearly all in the same zone.
_SIMILAR_SHARE, _SAME_ZONE_SHARE = 0.5, 0.9
# Approximate fraction of pairs at _SIMILAR_SHARE that match on no band. Fewer still fail the mark threshold.
_BAND_MISS_RATE = 0.005
_MIN_EQUAL_MARKS_PER_BIN = 6
# No context is needed up to this many variants. Each context step supports this factor more at the same bucket size.
_VARIANTS_WITHOUT_CONTEXT = 250_000
_GAIN_PER_CONTEXT_STEP = 6
_CONTEXT_STEPS_PER_GRAM = 4


@dataclass(frozen=True)
class LineMatchCriteria:
    """Thresholds for duplicate lines: they must reach ``min_similarity``, and are always compared within ``radius`` bits.

    Similarity is 1 - edit distance / max length, computed on the normalised lines: their alphanumeric
    words, lowercased and joined by spaces. Normalised lines shorter than ``min_chars`` are never removed.
    """

    radius: int = 3
    min_similarity: float = 0.8
    min_chars: int = 1

    def __post_init__(self) -> None:
        if not (0 <= self.radius < 32 and 0 <= self.min_similarity <= 1):
            raise ValueError(
                "The radius must be from 0 to 31 and the similarity from 0 to 1"
            )

    def allowed_edits(self, length: Column, other_length: Column) -> Column:
        """Return the maximum edit distance at which lines of these lengths count as similar."""
        return F.floor(
            F.greatest(length, other_length) * (1 - self.min_similarity) + 1e-9
        ).cast("int")

    def lengths_fit(self, one: Column, other: Column) -> Column:
        """Check whether the length difference between two sketches is within the allowed edit distance."""
        return F.abs(one["length"] - other["length"]) <= self.allowed_edits(
            one["length"], other["length"]
        )

    def is_near(self, one: Column, other: Column) -> Column:
        """Check whether the fingerprints of two sketches are within the Hamming radius."""
        return (
            F.bit_count(one["fingerprint"].bitwiseXOR(other["fingerprint"]))
            <= self.radius
        )

    def is_candidate(self, one: Column, other: Column) -> Column:
        """Check whether two sketches form a candidate pair for verification by edit distance."""
        hashes_match = self.is_near(one, other) | _sketches_match(one, other)
        return (
            self.lengths_fit(one, other)
            & (one["variant"] != other["variant"])
            & hashes_match
        )

    def is_similar(self, left: Column, right: Column, is_likely: bool = True) -> Column:
        """Check whether two normalised lines are similar. ``is_likely`` is only a performance hint."""
        return within_edit_distance(
            left, right, self.allowed_edits(F.length(left), F.length(right)), is_likely
        )


def dedup_lines(
    documents: DataFrame,
    match: LineMatchCriteria = LineMatchCriteria(),
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str | None = "removed_lines",
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence (by id and line number) in each cluster of similar lines.

    ``removed_column`` lists the zero-based indices of the ``\\n``-separated lines removed from each text; all
    other lines are preserved byte for byte. Lines without a letter or digit are always kept, and null or empty
    texts are unchanged. Lines are compared in full, regardless of length.

    Every row is returned, and empty input gives empty output. Rows with the same id and text are treated as one
    document and get the same result. Null ids sort last, and ties on id are broken by the text hash. Other columns
    pass through, except that an existing ``removed_column`` is overwritten.
    """
    doc_key = document_key(id_column, text_column)
    texts = documents.select(
        doc_key.alias("document"), F.col(text_column).alias("text")
    )
    with temporarily(
        documents.sparkSession, lambda: _find_duplicate_lines(texts, match)
    ) as duplicates:
        removed_lines = staged(duplicates, "removed-lines")

    indices_col = unique_column_name(documents, "_removed")
    lines_col = unique_column_name(documents, "_lines")
    annotated = with_lookup(documents, doc_key, removed_lines, indices_col)
    annotated = annotated.withColumn(
        lines_col, F.when(F.col(indices_col).isNotNull(), F.split(text_column, "\n"))
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), indices_col
    )
    deduped_text = F.array_join(
        F.transform(kept_indices, lambda index: F.get(lines_col, index)), "\n"
    )
    output_columns = {text_column: F.coalesce(deduped_text, text_column)}
    if removed_column:
        output_columns[removed_column] = F.coalesce(
            indices_col, F.array().cast("array<int>")
        )
    return annotated.withColumns(output_columns).drop(indices_col, lines_col)


def line_fingerprints(variants: DataFrame) -> DataFrame:
    """Return each variant's ``length`` and SimHash ``fingerprint``, given rows of (variant, length, normal).

    The features are the line's distinct words, weighted by byte length. This approximates edit distance
    and prevents short, common words from making unrelated fingerprints similar.
    """
    group_keys = ["variant", "length"]
    words = variants.select(
        *group_keys, F.explode(F.array_distinct(F.split("normal", " "))).alias("word")
    )
    features = words.select(
        *group_keys,
        F.xxhash64("word").alias("bits"),
        F.octet_length("word").alias("weight"),
    )
    bit_weights = [
        F.sum(
            F.shiftright("bits", bit).bitwiseAND(_PACKED_COUNTER_MASK) * F.col("weight")
        )
        for bit in range(32)
    ]
    # With this bias added, a counter reaches 2^30 if and only if it holds more than half of the total weight.
    bias = (2**30 - 1 - F.shiftright(F.sum("weight"), 1)) * _PACKED_COUNTER_MASK
    # Taking the majority vote inside the aggregation would generate a method too large for the JVM to compile.
    counter_cols = [f"counters_{bit}" for bit in range(32)]
    votes = (
        features.groupBy(*group_keys)
        .agg(bias, *bit_weights)
        .toDF(*group_keys, "head_start", *counter_cols)
    )
    majority_bits = [
        F.shiftright(F.col(name) + F.col("head_start"), 30).bitwiseAND(
            _PACKED_COUNTER_MASK
        )
        for name in counter_cols
    ]
    shifted_bits = [
        F.shiftleft(majority, bit) for bit, majority in enumerate(majority_bits)
    ]
    return votes.select(*group_keys, _bitwise_or_all(shifted_bits).alias("fingerprint"))


def line_signatures(
    variants: DataFrame, match: LineMatchCriteria, n_variants: int
) -> DataFrame:
    """Compute MinHash marks and ``band_<n>`` keys per variant and n-gram size ``gram``, from (variant, length, normal).

    Longer lines use longer n-grams. A line also gets a signature at the n-gram size of its shortest possible match.
    A band key is null if both of its bins are empty.
    """
    bands = signature_bands(n_variants)
    bin_col = F.col("bin")
    values = [F.col(f"value_{hash_index}") for hash_index in range(_HASHES_PER_BIN)]

    def build_bin_key(hash_index: int) -> Column:
        position, zone_offset = (
            bits.bitwiseAND(2**_PLACE_BITS - 1)
            for bits in (values[hash_index], F.hash(bin_col, F.lit(hash_index)))
        )
        zone = F.shiftright(position * _NUM_ZONES + zone_offset, _PLACE_BITS)
        return F.hash(F.shiftright(values[hash_index], _PLACE_BITS), zone).alias(
            f"key_{hash_index}"
        )

    marks = [
        F.xxhash64(F.shiftright(value, _RANK_SHIFT)).bitwiseAND(15) for value in values
    ]
    packed_marks = _bitwise_or_all(
        [F.shiftleft(mark, 4 * hash_index) for hash_index, mark in enumerate(marks)]
    ).alias("marks")
    minhashes = _minhash_values(variants, match, _context_steps(n_variants))
    bins = minhashes.select(
        "variant",
        "gram",
        bin_col,
        packed_marks,
        *map(build_bin_key, range(_HASHES_PER_BIN)),
    )
    return bins.groupBy("variant", "gram").agg(
        *[
            F.bit_xor(F.when(bin_col == n, F.col("marks")).otherwise(0)).alias(name)
            for n, name in enumerate(_MARK_COLUMNS)
        ],
        *[
            F.bit_xor(
                F.when(bin_col.isin(*bin_pair), F.col(f"key_{hash_index}"))
            ).alias(f"band_{n}")
            for n, (hash_index, bin_pair) in enumerate(bands)
        ],
    )


def signature_bands(n_variants: int) -> list[tuple[int, tuple[int, ...]]]:
    """Return each band's hash index and bin pair. Larger corpora get more bands to offset the recall lost to context."""
    p_ngram_intact = 2 * _SIMILAR_SHARE / (1 + _SIMILAR_SHARE)
    p_context_intact = p_ngram_intact ** (
        _context_steps(n_variants) / _CONTEXT_STEPS_PER_GRAM
    )
    p_band_match = (_SIMILAR_SHARE * _SAME_ZONE_SHARE * p_context_intact) ** 2
    n_bands = math.ceil(math.log(_BAND_MISS_RATE) / math.log1p(-p_band_match))

    def build_band(band_index: int) -> tuple[int, tuple[int, ...]]:
        # Pair the bins round-robin, so that no MinHash value is reused until all have been used.
        (round_index, pair_index), last_bin = divmod(band_index, _BINS // 2), _BINS - 1
        return _HASH_STEP * round_index % _HASHES_PER_BIN, (
            (round_index + pair_index) % last_bin,
            (round_index - pair_index) % last_bin if pair_index else last_bin,
        )

    return list(map(build_band, range(n_bands)))


def pigeonhole_masks(radius: int, n_variants: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``radius`` differ only inside one of them.

    Larger corpora use more, narrower blocks, which gives longer bucket keys without changing the result.
    """
    n_blocks = radius + 1
    while n_blocks < 64 and n_variants > _RANDOM_COLLISION_ROWS * 2 ** (
        64 * (n_blocks - radius) / n_blocks
    ):
        n_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return [
        (sum(masked_blocks) + 2**63) % 2**64 - 2**63
        for masked_blocks in combinations(block_masks, radius)
    ]


def _bitwise_or_all(columns: Sequence[Column]) -> Column:
    return reduce(lambda acc, column: acc.bitwiseOR(column), columns)


def _ngram_size(length: Column) -> Column:
    """Return 2 below 16 characters, plus 1 each time the length quadruples, so unrelated lines share few n-grams."""
    return F.shiftright(F.length(F.bin(F.greatest(length, F.lit(4)))) + 1, 1)


def _context_steps(n_variants: int) -> int:
    return math.ceil(
        math.log(max(1, n_variants / _VARIANTS_WITHOUT_CONTEXT), _GAIN_PER_CONTEXT_STEP)
    )


def _minhash_values(
    variants: DataFrame, match: LineMatchCriteria, context_steps: int
) -> DataFrame:
    """Compute the MinHash ``value_<n>`` of each hash function per variant, ``gram`` and non-empty ``bin``."""
    length, ngram_size, utf16_bytes, start = map(
        F.col, ("length", "gram", "units", "start")
    )
    ngram_sizes = F.sequence(
        _ngram_size(length - match.allowed_edits(length, length)), _ngram_size(length)
    )
    replicas = F.sequence(
        F.lit(0), F.when(ngram_size <= _UNPARTITIONED_GRAM_SIZE, _BINS - 1).otherwise(0)
    )
    lines = variants.withColumn("gram", F.explode(ngram_sizes)).withColumn(
        "copy", F.explode(replicas)
    )
    # With two bytes per character, an n-gram can be sliced by offset without scanning the preceding text.
    lines = lines.withColumn(
        "units", F.encode(F.concat(F.lit(" "), "normal", F.lit(" ")), "UTF-16BE")
    )
    context_size = (ngram_size * (context_steps / _CONTEXT_STEPS_PER_GRAM)).cast("int")
    position_scale = 2**_PLACE_BITS / F.greatest(
        F.octet_length(utf16_bytes), F.lit(2 * _NUM_ZONES * _MIN_ZONE_CHARS)
    )
    lines = lines.withColumns(
        {
            "width": 2 * ngram_size,
            "reach": 2 * (ngram_size + context_size),
            "scale": position_scale,
        }
    )
    start_offsets = F.sequence(
        F.lit(1),
        F.greatest(F.lit(1), F.octet_length(utf16_bytes) - 2 * ngram_size + 1),
        F.lit(2),
    )

    ngram_hash = F.shiftrightunsigned(
        F.xxhash64(utf16_bytes.substr(start, F.col("width")), "copy"), 1
    )
    bits = F.col("bits")
    rank = bits.bitwiseAND(-1 << _RANK_SHIFT)
    position = F.floor(start * F.col("scale"))
    context_hash = F.xxhash64(utf16_bytes.substr(start, F.col("reach"))).bitwiseAND(
        (2**_CONTEXT_BITS - 1) << _PLACE_BITS
    )
    bin_index = F.when(ngram_size <= _UNPARTITIONED_GRAM_SIZE, F.col("copy")).otherwise(
        bits % _BINS
    )
    features = lines.withColumn("start", F.explode(start_offsets)).withColumn(
        "bits", ngram_hash
    )
    features = features.withColumns(
        {"bin": bin_index, "value": _bitwise_or_all([rank, context_hash, position])}
    )

    # Each hash function flips different high bits of the rank, so it favours different n-grams.
    stride = (2**63 >> _RANK_SHIFT) // _HASHES_PER_BIN
    rng = random.Random(0)
    xor_masks = [
        (hash_index * stride + rng.randrange(stride)) << _RANK_SHIFT
        for hash_index in range(_HASHES_PER_BIN)
    ]
    min_values = [
        F.min(F.col("value").bitwiseXOR(mask)).alias(f"value_{hash_index}")
        for hash_index, mask in enumerate(xor_masks)
    ]
    return features.groupBy("variant", "gram", "bin").agg(*min_values)


def _sketches_match(one: Column, other: Column) -> Column:
    """Check whether two sketches have enough equal marks, averaged over the bins that are non-empty in either."""

    def compute_margin(left_marks: Column, right_marks: Column) -> Column:
        diff_bits = left_marks.bitwiseXOR(right_marks)
        # Any set low bit of a mark carries into its high bit. Flipping the sign bit prevents overflow in the sum.
        carries = (
            diff_bits.bitwiseAND(_LOWER_BITS) + (_LOWER_BITS + _SIGN_BIT)
        ).bitwiseXOR(_SIGN_BIT)
        n_mismatches = F.bit_count(
            carries.bitwiseOR(diff_bits).bitwiseAND(~_LOWER_BITS)
        )
        return F.when(left_marks.bitwiseOR(right_marks) == 0, 0).otherwise(
            _HASHES_PER_BIN - _MIN_EQUAL_MARKS_PER_BIN - n_mismatches
        )

    return sum(compute_margin(one[name], other[name]) for name in _MARK_COLUMNS) >= 0


def _normalise_line(text: str) -> Column:
    return F.concat_ws(" ", F.regexp_extract_all(F.lower(text), F.lit(_WORDS), 0))


def _find_duplicate_lines(texts: DataFrame, match: LineMatchCriteria) -> DataFrame:
    """Return the sorted indices of the ``lines`` to remove for each (document, text) that has any."""
    occurrences = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    # Filter after staging, or predicate pushdown would evaluate the word extraction twice.
    variants = staged(_build_variants(occurrences), "line-variants", "zstd").filter(
        F.col("length") >= max(1, match.min_chars)
    )
    duplicates = _find_exact_duplicates(occurrences, variants, match).union(
        _find_near_duplicates(variants, match)
    )
    return duplicates.groupBy("document").agg(
        F.sort_array(F.collect_list("line")).alias("lines")
    )


def _build_variants(occurrences: DataFrame) -> DataFrame:
    """Group (document, line, text) by normalised line. Variant ids are arbitrary and only stable once written."""
    first_occurrence = F.min(F.struct("document", "line")).alias("first")
    variants = (
        occurrences.withColumn("normal", _normalise_line("text"))
        .groupBy(F.xxhash64("normal"), "normal")
        .agg(first_occurrence)
    )
    variant_id = F.monotonically_increasing_id().alias("variant")
    return variants.select(
        variant_id, F.length("normal").alias("length"), "normal", "first"
    )


def _find_exact_duplicates(
    occurrences: DataFrame, variants: DataFrame, match: LineMatchCriteria
) -> DataFrame:
    """Return the (document, line) of every occurrence that is not the first of its variant."""
    has_variant = F.length(_normalise_line("text")) >= max(1, match.min_chars)
    if match.min_chars <= 1:
        # Fast path: any ASCII letter or digit qualifies the line without extracting its words.
        has_variant = F.col("text").rlike("[A-Za-z0-9]") | has_variant
    # A leading numeric join key lets the sort use key prefixes, which structs do not support.
    join_keys = ["document.text_hash", "document", "line"]
    first_occurrences = variants.select("first.*").select(*join_keys)
    duplicates = (
        occurrences.filter(has_variant)
        .select(*join_keys)
        .join(first_occurrences, first_occurrences.columns, "left_anti")
    )
    return duplicates.select("document", "line")


def _find_near_duplicates(variants: DataFrame, match: LineMatchCriteria) -> DataFrame:
    """Return the first occurrence (document, line) of every variant that is not the earliest in its component."""
    with temporarily(
        variants.sparkSession, lambda: _build_bucket_members(variants, match)
    ) as bucket_members:
        members = staged(bucket_members, "line-buckets")
    candidates = staged(
        variants.join(members.select("variant").distinct(), "variant", "left_semi"),
        "line-suspects",
    )
    clusters = candidates.select("variant", "first").join(
        _cluster_variants(members, candidates, match), "variant"
    )
    clusters = staged(clusters, "line-groups")
    representatives = clusters.groupBy("component").agg(
        F.min_by("variant", "first").alias("variant")
    )
    return clusters.join(representatives, "variant", "left_anti").select("first.*")


def _build_bucket_members(variants: DataFrame, match: LineMatchCriteria) -> DataFrame:
    """Return the sketches that have a candidate in a ``bucket``, each assigned to a ``part`` of that bucket."""
    n_variants = variants.count()
    sketches = _build_sketches(variants, match, n_variants)
    members = _partition_buckets(
        _find_bucket_candidates(sketches, match, n_variants)
    ).join(sketches, "sketch")
    return members.select("bucket", "part", "sketch", *_SKETCH_COLUMNS)


def _cluster_variants(
    members: DataFrame, candidates: DataFrame, match: LineMatchCriteria
) -> DataFrame:
    """Cluster similar variants into connected components, returning rows of (variant, component)."""
    initial_pairs = staged(_initial_candidate_pairs(members, match), "line-pairs")
    components = connected_components(_verify_pairs(initial_pairs, candidates, match))
    labels = candidates.join(
        components.withColumnRenamed("node", "variant"), "variant", "left"
    )
    labels = staged(
        labels.select("variant", F.coalesce("component", "variant").alias("component")),
        "line-labels",
    )

    unresolved = staged(
        _unresolved_members(members, labels, initial_pairs), "line-unsettled"
    )
    return relabel_components(
        labels,
        connected_components(
            _find_cross_component_edges(unresolved, candidates, match)
        ),
    )


def _build_sketches(
    variants: DataFrame, match: LineMatchCriteria, n_variants: int
) -> DataFrame:
    """Join each signature to its variant's length and fingerprint, and assign an arbitrary ``sketch`` id."""
    n_partitions = max(
        get_shuffle_partitions(variants), n_variants // _VARIANTS_PER_TASK
    )
    partitioned = variants.select("variant", "length", "normal").repartition(
        n_partitions, "variant"
    )
    sketches = line_signatures(partitioned, match, n_variants).join(
        line_fingerprints(partitioned).hint("shuffle_hash"), "variant"
    )
    return staged(
        sketches.withColumn("sketch", F.monotonically_increasing_id()), "line-sketches"
    )


def _find_bucket_candidates(
    sketches: DataFrame, match: LineMatchCriteria, n_variants: int
) -> DataFrame:
    """Return a (sketch, bucket) row for each bucket in which a sketch has a candidate."""
    keys_per_batch = max(
        _MIN_KEYS_PER_BATCH, _BUCKET_ROWS_PER_BATCH // max(1, n_variants)
    )
    band_keys = [F.col(name) for name in sketches.columns if name.startswith("band_")]
    simhash_keys = [
        F.col("fingerprint").bitwiseOR(mask)
        for mask in pigeonhole_masks(match.radius, n_variants)
    ]
    primary_sketches = sketches.filter(F.col("gram") == _ngram_size(F.col("length")))
    band_candidates = _filter_with_candidates(
        sketches, band_keys, keys_per_batch, match, _sketches_match
    )
    # SimHash rows need no marks and are less than half as wide, so a batch can hold twice as many keys.
    return band_candidates.union(
        _filter_with_candidates(
            primary_sketches, simhash_keys, 2 * keys_per_batch, match, match.is_near
        )
    )


def _sketch_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{name}").alias(name) for name in _SKETCH_COLUMNS])


def _filter_with_candidates(
    sketches: DataFrame,
    keys: Sequence[Column],
    keys_per_batch: int,
    match: LineMatchCriteria,
    match_predicate: Callable[[Column, Column], Column],
) -> DataFrame:
    """Keep members with a candidate in their bucket. The semi-join stops at the first match, so it emits no pairs.

    Hot buckets, detected from a 1% sample of the variants, skip the join and keep all their members.
    """

    def explode_buckets(df: DataFrame, key_array: Column) -> DataFrame:
        return df.withColumn("bucket", F.explode(key_array)).dropna(subset="bucket")

    key_batches = list(batched(keys, keys_per_batch))
    all_keys = F.array(*keys)
    sampled_sizes = (
        explode_buckets(
            sketches.filter(F.pmod(F.xxhash64("variant"), F.lit(100)) == 0), all_keys
        )
        .groupBy("bucket")
        .count()
    )
    largest_buckets = sampled_sizes.filter(
        F.col("count") * 100 > _CROWDED_BUCKET_ROWS
    ).orderBy(F.desc("count"), "bucket")
    hot_buckets = [
        row.bucket for row in largest_buckets.take(MAX_HOT_KEYS * len(key_batches))
    ]
    is_regular_bucket = ~F.col("bucket").isin(hot_buckets)
    left = _sketch_struct("a.")
    right = _sketch_struct("b.")
    in_same_bucket = F.expr("a.bucket = b.bucket AND a.sketch != b.sketch")
    join_condition = (
        in_same_bucket & match.lengths_fit(left, right) & match_predicate(left, right)
    )

    def search_batch(batch_keys: Sequence[Column]) -> DataFrame:
        bucketed = explode_buckets(sketches, F.array(*batch_keys)).filter(
            is_regular_bucket
        )
        # Both sides need the same columns, in table order, so they reuse a single shuffle.
        matched = bucketed.alias("a").join(
            bucketed.alias("b"), join_condition, "left_semi"
        )
        return staged(matched.select("bucket", "sketch"), "line-candidates")

    candidate_dfs = list(map(search_batch, key_batches))
    if hot_buckets:
        hot_members = explode_buckets(
            sketches, F.filter(all_keys, lambda key: key.isin(hot_buckets))
        )
        candidate_dfs.append(
            staged(hot_members.select("bucket", "sketch"), "line-crowds")
        )
    return reduce(lambda acc, df: acc.union(df), candidate_dfs)


def _partition_buckets(buckets: DataFrame) -> DataFrame:
    """Drop singleton buckets and assign each remaining member to a ``part`` out of its bucket's ``parts``.

    Near-duplicates collide in most of their bands, so single-part buckets with identical members are deduplicated.
    """
    count, bucket = F.col("count"), F.col("bucket")
    sizes = buckets.groupBy(bucket).agg(
        F.count("*").alias("count"), F.bit_xor(F.xxhash64("sketch")).alias("digest")
    )
    by_membership = sizes.filter(count > 1).groupBy(
        count, F.when(count <= _PART_ROWS, F.col("digest")).otherwise(bucket)
    )
    sizes = staged(
        by_membership.agg(F.min(bucket).alias("bucket")).select(bucket, count),
        "line-bucket-sizes",
    )
    part_counts = sizes.select(bucket, F.ceil(count / _PART_ROWS).alias("parts"))
    members = salted_join(buckets, part_counts, ["bucket"], sizes=sizes)
    return members.withColumn(
        "part", F.pmod(F.xxhash64("sketch", bucket), F.col("parts"))
    )


def _initial_candidate_pairs(members: DataFrame, match: LineMatchCriteria) -> DataFrame:
    """Return candidate pairs (a, b) of each member and the first in its bucket part, or else its predecessor."""
    window = Window.partitionBy("bucket", "part").orderBy("variant")
    neighbours = {
        "head": F.first(_sketch_struct()).over(window),
        "previous": F.lag(_sketch_struct()).over(window),
    }
    partner_options = [
        F.when(match.is_candidate(_sketch_struct(), other), F.array(other["variant"]))
        for other in map(F.col, neighbours)
    ]
    # Filtering on the partner would duplicate its predicates and generate a method too large for the JVM to compile.
    return (
        members.withColumns(neighbours)
        .select(F.explode(F.coalesce(*partner_options)), "variant")
        .toDF("a", "b")
        .distinct()
    )


def _bucket_grids(members: DataFrame) -> DataFrame:
    """Return the ``largest`` component and the grid's ``rows`` and ``columns`` for each multi-component bucket.

    Each member is replicated across a grid row, so a bucket dominated by its largest component gets a single column.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_size = F.sum("count")
    largest = F.max(F.struct("count", "component"))
    fraction_outside = 1 - largest["count"] / bucket_size
    n_cells = F.least(
        bucket_size * F.sqrt(fraction_outside) / _ROWS_PER_CELL,
        F.lit(get_shuffle_partitions(members)),
    )
    n_columns = F.greatest(F.floor(F.sqrt(n_cells * fraction_outside)), F.lit(1))
    grids = component_sizes.groupBy("bucket").agg(
        F.count("*") > 1, largest["component"], F.ceil(n_cells / n_columns), n_columns
    )
    return (
        grids.toDF("bucket", "is_mixed", "largest", "rows", "columns")
        .filter("is_mixed")
        .drop("is_mixed")
    )


def _unresolved_members(
    members: DataFrame, labels: DataFrame, tried: DataFrame
) -> DataFrame:
    """Return members of multi-component buckets, with their ``earlier`` such buckets and already ``tried`` partners."""
    grids = staged(_bucket_grids(members.join(labels, "variant")), "line-grids")
    checked_partners = tried.groupBy(F.col("b").alias("variant")).agg(
        F.collect_list("a").alias("tried")
    )
    unresolved = salted_join(members.drop("part"), grids, ["bucket"])
    unresolved = unresolved.join(labels, "variant").join(
        checked_partners, "variant", "left"
    )
    preceding_window = (
        Window.partitionBy("variant", "sketch")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    exclusion_columns = {
        "earlier": F.collect_list("bucket").over(preceding_window),
        "tried": F.coalesce("tried", F.array()),
    }
    return unresolved.withColumns(exclusion_columns)


def _find_cross_component_edges(
    unresolved: DataFrame, candidates: DataFrame, match: LineMatchCriteria
) -> DataFrame:
    """Return edges (a, b) between components by verifying all candidate pairs that have not been checked yet.

    Two sketches are compared only in the first bucket they share. A bucket's largest component appears only on the
    target side of the join, and a text is shuffled only to the cells in which it has a candidate.
    """
    cell_keys = ["bucket", "row", "column"]
    texts = candidates.select("variant", "normal")

    def assign_cells(
        members: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        assigned = members.withColumn(
            hash_axis, F.pmod(F.xxhash64("sketch"), F.col(f"{hash_axis}s"))
        )
        return assigned.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)),
        )

    targets = assign_cells(unresolved, "row", "column").alias("a")
    probes = assign_cells(
        unresolved.filter("component != largest"), "column", "row"
    ).alias("b")
    join_conditions = [
        *[F.col(f"a.{name}") == F.col(f"b.{name}") for name in cell_keys],
        F.expr("a.component = b.largest OR a.component < b.component"),
        match.is_candidate(_sketch_struct("a."), _sketch_struct("b.")),
        ~F.expr(
            "array_contains(a.tried, b.variant) OR array_contains(b.tried, a.variant)"
        ),
        ~F.arrays_overlap("a.earlier", "b.earlier"),
    ]

    def attach_texts(members: DataFrame, other_side: DataFrame) -> DataFrame:
        matched = members.join(other_side, join_conditions, "left_semi").join(
            texts, "variant"
        )
        return matched.repartition(get_shuffle_partitions(matched), *cell_keys)

    left = attach_texts(targets, probes).alias("a")
    right = attach_texts(probes, targets).alias("b")
    edges = left.join(
        right,
        [
            *join_conditions,
            match.is_similar(F.col("a.normal"), F.col("b.normal"), is_likely=False),
        ],
    )
    return edges.select("a.component", "b.component").toDF("a", "b")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, match: LineMatchCriteria
) -> DataFrame:
    """Keep the variant pairs (a, b) whose texts are similar. The input may be skewed on ``a``."""
    texts = candidates.select("variant", "normal")
    # Verification is CPU-bound, so set the partition count explicitly rather than by data size.
    pair_texts = salted_join(pairs, texts.toDF("a", "left"), ["a"]).repartition(
        get_shuffle_partitions(pairs), "b"
    )
    pair_texts = pair_texts.join(texts.toDF("b", "right"), "b")
    return pair_texts.filter(match.is_similar(F.col("left"), F.col("right"))).select(
        *pairs.columns
    )
