"""Detect benchmark items in training documents using per-passage BM25 retrieval followed by an overlap check.

The items are indexed and the documents act as queries, so the search scans the corpus without
shuffling it. Terms are word bigrams, ignoring case and punctuation. Each item is indexed as
entries of at most ``ENTRY_WORDS`` words; passages are twice as long and overlap by half, so every
copy of an entry is fully contained in some passage, regardless of item or document length.

A quote of a small part of an entry can score arbitrarily low, so long word n-grams are also looked up by hash.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.llm.frames import document_key, salted_join, staged
from pulsemart.llm.texts import (
    Words,
    apply_text_udf,
    offsets_to_segment_ids,
    split_words,
    sanitize_text,
)
from pulsemart.llm.wand import InvertedIndex
from pulsemart.operators.skew import broadcast_if_small

ENTRY_WORDS = 64
# Bytes of item text per broadcast index shard. A larger benchmark requires one corpus scan per shard.
SHARD_BYTES = 16 << 20

# Standard BM25 parameters.
_K1, _B = 1.2, 0.75
# An odd multiplier for polynomial hashes modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_MATCH_FIELDS = """matches array<struct<
    item: bigint, bm25_share: double, question_overlap: double, answer_overlap: double, contaminated: boolean>>"""


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for retrieving an item for a document and for flagging it as leaked.

    An item is retrieved if a passage reaches ``min_bm25_share`` of the BM25 self-score of one of its entries.
    Question or answer overlap is the fraction of that part's words covered by n-grams of ``run_words`` words (or the
    whole part, if shorter) that occur near the retrieved passages. The item is leaked if either overlap reaches
    ``min_overlap`` and at least ``min_words`` (or all) of its words match. Items shorter than ``run_words`` words
    are too short to indicate a leak.

    Regardless of these thresholds, an exact match of ``quote_words`` consecutive words retrieves the item and flags
    it as leaked. The match may span the question and the answer.
    """

    min_bm25_share: float = 0.35
    min_overlap: float = 0.5
    min_words: int = 10
    run_words: int = 4
    quote_words: int = 13

    def __post_init__(self) -> None:
        if self.min_bm25_share <= 0 or min(self.run_words, self.quote_words) < 2:
            raise ValueError(
                "The BM25 share must be above 0, and a run needs at least two words"
            )


def split_question_answer(benchmark: DataFrame) -> DataFrame:
    """Split (item_id, text) into (item_id, question, answer). With multiple sentences, the last is the answer."""
    pattern = r"(?s)\A(.*(?:[.!?]\s|\n))\s*(\S.*)\z"
    question, answer = (
        F.nullif(F.regexp_extract("text", pattern, group), F.lit(""))
        for group in (1, 2)
    )
    return benchmark.select(
        "item_id",
        F.coalesce(question, "text").alias("question"),
        answer.alias("answer"),
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and retrieved item from ``items`` (item_id, question, answer).

    Each row has the document id, ``item_id``, the best ``bm25_share``, ``question_overlap`` and ``answer_overlap``
    (null for a part with no words), and a ``contaminated`` flag. Matches are not ranked, so all ties are included.

    Null and empty texts never match, on either side. Null ids are preserved, duplicate documents are each
    reported, duplicate items count once, other columns are ignored, and an empty input returns no rows.
    """
    matches = _find_matches(
        documents, items, criteria, shard_bytes, id_column, text_column
    )
    return matches.select(
        F.col("document.id").alias(id_column), *matches.drop("document").columns
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows whose own text ``find_leaks`` flags as contaminated, preserving all columns."""
    matches = _find_matches(
        documents, items, criteria, shard_bytes, id_column, text_column
    )
    contaminated = broadcast_if_small(
        matches.where("contaminated").select("document").distinct()
    )
    return documents.join(
        contaminated,
        document_key(id_column, text_column) == contaminated["document"],
        "left_anti",
    )


def build_bm25_postings(
    items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Build postings (item, entry, term, weight) from (item, question, answer). Each entry's weights sum to 1."""
    term_counts = items.select("item", "question", "answer").mapInArrow(
        partial(_count_terms, criteria=criteria),
        "item bigint, entry bigint, length bigint, term bigint, tf bigint",
    )
    term_counts = staged(term_counts, "item-terms")
    entries = term_counts.select("item", "entry", "length").distinct()
    n_entries, mean_length = entries.agg(
        F.count("*"), F.coalesce(F.avg("length"), F.lit(1.0))
    ).first()
    doc_freqs = term_counts.groupBy("term").count()

    idf = F.log1p((n_entries - F.col("count") + 0.5) / (F.col("count") + 0.5))
    saturation = (
        F.col("tf")
        * (_K1 + 1)
        / (F.col("tf") + _K1 * (1 - _B + _B * F.col("length") / mean_length))
    )
    scored = salted_join(term_counts, doc_freqs, ["term"], sizes=doc_freqs).withColumn(
        "score", idf * saturation
    )
    self_score = F.sum("score").over(Window.partitionBy("item", "entry"))
    return scored.select(
        "item", "entry", "term", (F.col("score") / self_score).alias("weight")
    )


def _find_matches(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria,
    shard_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    items = items.select(
        "item_id",
        sanitize_text("question").alias("question"),
        sanitize_text("answer").alias("answer"),
    )
    items = staged(
        items.distinct().withColumn("item", F.monotonically_increasing_id()), "items"
    )
    postings = staged(build_bm25_postings(items, criteria), "postings")
    total_bytes = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer") + 1)
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def search_shard(shard: int) -> DataFrame:
        in_shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)) == shard
        tables = [
            table.where(in_shard).toArrow()
            for table in (items.drop("item_id"), postings)
        ]
        index = documents.sparkSession.sparkContext.broadcast(tables)
        search_result = apply_text_udf(
            text_column, _ShardSearcher(index, criteria), _MATCH_FIELDS
        )
        nested = documents.select(
            document_key(id_column, text_column).alias("document"),
            search_result.alias("found"),
        )
        matches = staged(
            nested.select("document", F.inline("found.matches")), "matches"
        )
        index.destroy()
        return matches

    matches = reduce(lambda acc, df: acc.union(df), map(search_shard, range(n_shards)))
    with_item_ids = salted_join(matches, items.select("item", "item_id"), ["item"])
    return with_item_ids.select(
        "document", "item_id", *matches.drop("document", "item").columns
    )


class _ShardSearcher:
    """Searches batches of texts against one index shard, building its lookup structures once per task."""

    def __init__(self, shard: Broadcast, criteria: LeakCriteria):
        self._shard = shard
        self._criteria = criteria

    def __call__(self, texts: pa.Array) -> dict[str, list]:
        words = _tokenize(texts)
        matches: list[list] = [[] for _ in range(len(texts))]
        for (text_id, item), passages in self._retrieve(words).items():
            overlaps = self._verify(
                words, text_id, item, [start for start, _ in passages]
            )
            matches[text_id].append(
                (
                    item,
                    min(1.0, round(max(score for _, score in passages), 9)),
                    *overlaps,
                )
            )
        return {"matches": matches}

    @cached_property
    def _index(self) -> tuple[InvertedIndex, np.ndarray]:
        postings = self._shard.value[1].to_pandas()
        entries = postings.groupby(["item", "entry"])
        index = InvertedIndex(
            postings["term"].to_numpy(),
            entries.ngroup().to_numpy(),
            postings["weight"].to_numpy(),
        )
        return index, entries["item"].first().to_numpy()

    @cached_property
    def _items(self) -> tuple[dict[int, int], list[Words]]:
        items = self._shard.value[0]
        parts = [
            _tokenize(items[part].combine_chunks()) for part in ("question", "answer")
        ]
        return {item: row for row, item in enumerate(items["item"].to_pylist())}, parts

    @cached_property
    def _quotable(self) -> tuple[pd.Index, np.ndarray, np.ndarray]:
        """An index of the items' n-grams of ``quote_words`` words, as (distinct hashes, offsets into items, items)."""
        items = self._shard.value[0].to_pydict()
        words = _tokenize(
            pa.array(
                map(" ".join, zip(items["question"], items["answer"])),
                pa.large_string(),
            )
        )
        positions, hashes = _ngram_hashes(
            _word_pair_hashes(words),
            offsets_to_segment_ids(words.bounds),
            self._criteria.quote_words,
        )
        ngrams = pd.DataFrame(
            {
                "hash": hashes,
                "item": np.repeat(items["item"], np.diff(words.bounds))[positions],
            }
        )
        ngrams = ngrams.drop_duplicates().sort_values("hash")
        unique_hashes, starts = np.unique(ngrams["hash"], return_index=True)
        return (
            pd.Index(unique_hashes),
            np.append(starts, len(ngrams)),
            ngrams["item"].to_numpy(),
        )

    @cached_property
    def _postings_by_item(self) -> list[np.ndarray]:
        postings = self._shard.value[1].sort_by("item")
        return [
            postings[name].to_numpy() for name in ("item", "entry", "term", "weight")
        ]

    def _retrieve(self, words: Words) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Map each retrieved (text, item) pair to its matching passages, as (start word offset, score)."""
        index, entry_items = self._index
        text_ids = offsets_to_segment_ids(words.bounds)
        bigrams = _word_pair_hashes(words)
        terms = index.term_numbers(bigrams)
        positions = np.flatnonzero((terms >= 0) & (text_ids[:-1] == text_ids[1:]))
        offsets_in_text = positions - words.bounds[text_ids[positions]]
        # Passages are keyed by start offset. A term belongs to the most recently started passage and the previous one.
        passage_starts = positions - offsets_in_text % ENTRY_WORDS
        has_previous = offsets_in_text >= ENTRY_WORDS
        hits = index.search(
            np.concatenate(
                [passage_starts, passage_starts[has_previous] - ENTRY_WORDS]
            ),
            terms[np.concatenate([positions, positions[has_previous]])],
            self._criteria.min_bm25_share - 1e-9,
        )
        retrieved = defaultdict(list)
        for hit_start, item, score in zip(
            hits.query.tolist(), entry_items[hits.entry].tolist(), hits.score.tolist()
        ):
            retrieved[text_ids[hit_start], item].append((hit_start, score))
        for hit_start, item in self._quotes(words, bigrams, text_ids):
            passages, (text_start, text_end) = (
                retrieved[text_ids[hit_start], item],
                words.bounds[text_ids[hit_start] :][:2],
            )
            for start in {hit_start, max(text_start, hit_start - ENTRY_WORDS)} - {
                seen for seen, _ in passages
            }:
                passages.append(
                    (
                        start,
                        self._share(
                            bigrams[start : min(start + 2 * ENTRY_WORDS, text_end - 1)],
                            item,
                        ),
                    )
                )
        return retrieved

    def _quotes(
        self, words: Words, bigrams: np.ndarray, text_ids: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return (passage start, quoted item) for each passage with an exact quote starting in its first half."""
        hash_index, offsets, items = self._quotable
        positions, hashes = _ngram_hashes(bigrams, text_ids, self._criteria.quote_words)
        ngram_ids = hash_index.get_indexer(hashes)
        positions = positions[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        passage_starts = (
            positions - (positions - words.bounds[text_ids[positions]]) % ENTRY_WORDS
        )
        quotes = zip(
            passage_starts.tolist(),
            offsets[ngram_ids].tolist(),
            offsets[ngram_ids + 1].tolist(),
        )
        return {
            (passage_start, item)
            for passage_start, start, end in quotes
            for item in items[start:end].tolist()
        }

    def _share(self, passage_terms: np.ndarray, item: int) -> float:
        """Return the passage's highest normalized BM25 score across the item's entries."""
        items, entries, terms, weights = self._postings_by_item
        item_rows = slice(*np.searchsorted(items, [item, item + 1]))
        return float(
            np.bincount(
                entries[item_rows],
                weights[item_rows] * np.isin(terms[item_rows], passage_terms),
            ).max(initial=0)
        )

    def _verify(
        self, words: Words, text_id: int, item: int, passage_starts: list[int]
    ) -> tuple:
        """Return (question overlap, answer overlap, contaminated) for a retrieved item."""
        row_by_item, all_parts = self._items
        parts = [
            part.between(*part.bounds[row_by_item[item] : row_by_item[item] + 2])
            for part in all_parts
        ]
        n_words = sum(map(len, parts))
        cursor, text_end = words.bounds[text_id : text_id + 2]
        context: list[bytes] = []
        for passage_start in sorted(passage_starts):
            start = max(cursor, passage_start - n_words)
            end = min(text_end, passage_start + 2 * ENTRY_WORDS + n_words)
            context += [b""] * int(start > cursor) + words.between(start, end)
            cursor = end

        match_counts = [
            _count_matched_words(part, context, self._criteria.run_words)
            for part in parts
        ]
        overlaps = [
            count / len(part) if part else None
            for count, part in zip(match_counts, parts)
        ]
        meets_min_overlap = any(
            overlap is not None and overlap >= self._criteria.min_overlap
            for overlap in overlaps
        )
        if meets_min_overlap and sum(match_counts) >= min(
            self._criteria.min_words, n_words
        ):
            return *overlaps, True
        quote_words = self._criteria.quote_words
        return (
            *overlaps,
            _count_matched_words(parts[0] + parts[1], context, quote_words)
            >= quote_words,
        )


def _count_terms(
    batches: Iterator[pa.RecordBatch], criteria: LeakCriteria
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [
            _terms_by_text(_tokenize(batch[part])) for part in ("question", "answer")
        ]
        rows = [
            np.broadcast_arrays(
                item, entry, len(terms), *np.unique(terms, return_counts=True)
            )
            for item, *item_parts in zip(batch["item"].to_pylist(), *parts)
            for entry, terms in enumerate(_split_into_entries(item_parts, criteria))
        ]
        if rows:
            yield pa.record_batch(
                list(np.hstack(rows)), ["item", "entry", "length", "term", "tf"]
            )


def _terms_by_text(words: Words) -> list[tuple[int, np.ndarray]]:
    """Return (word count, terms) for each text."""
    hashes = _word_pair_hashes(words)
    return [
        (end - start, hashes[start : max(start, end - 1)])
        for start, end in zip(words.bounds, words.bounds[1:])
    ]


def _split_into_entries(
    parts: Sequence[tuple[int, np.ndarray]], criteria: LeakCriteria
) -> Iterator[np.ndarray]:
    """Split an item's terms into evenly sized entries, keeping its parts separate if each alone could flag a leak."""
    word_counts, part_terms = zip(*parts)
    if sum(word_counts) >= criteria.run_words:
        for terms in (
            part_terms
            if min(word_counts) >= criteria.min_words
            else [np.concatenate(part_terms)]
        ):
            if len(terms):
                yield from np.array_split(terms, math.ceil(len(terms) / ENTRY_WORDS))


def _count_matched_words(
    part: list[bytes], context: list[bytes], ngram_size: int
) -> int:
    size = min(ngram_size, len(part))
    context_ngrams = set(zip(*[context[shift:] for shift in range(size)]))
    part_ngrams = enumerate(zip(*[part[shift:] for shift in range(size)]))
    return len(
        {
            start + shift
            for start, ngram in part_ngrams
            if ngram in context_ngrams
            for shift in range(size)
        }
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts.cast(pa.large_string())), _is_punctuation)


def _is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a byte mask of non-alphanumeric ASCII and the ranges U+0080-00BF, U+2000-203F and U+3000-303F."""
    mask = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])[
        data
    ]
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(
        ((data[:-1] == 0xE2) | (data[:-1] == 0xE3)) & (data[1:] == 0x80)
    )
    mask[two_byte_starts[:, None] + np.arange(2)] = True
    mask[three_byte_starts[:, None] + np.arange(3)] = True
    return mask


def _word_pair_hashes(words: Words) -> np.ndarray:
    """Return a polynomial hash of each word bigram."""
    if len(words.starts) < 3:
        return np.zeros(0, np.int64)
    lengths = np.diff(words.starts)
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    offsets_in_word = np.arange(len(words.data)) - np.repeat(words.starts[:-1], lengths)
    hashes = np.add.reduceat(words.data * powers[offsets_in_word], words.starts[:-1])
    return (hashes[:-1] + hashes[1:] * powers[lengths[:-1] - 1]).view(np.int64)


def _ngram_hashes(
    bigrams: np.ndarray, text_ids: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and hash of each n-gram of ``n_words`` words within a text, given the bigram hashes."""
    n_ngrams = max(0, len(text_ids) - n_words + 1)
    hashes = np.zeros(n_ngrams, np.uint64)
    for shift in range(n_words - 1):
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_HASH_BASE)
        hashes += bigrams[shift : shift + n_ngrams].view(np.uint64)
    positions = np.flatnonzero(text_ids[:n_ngrams] == text_ids[n_words - 1 :])
    return positions, hashes[positions].view(np.int64)
