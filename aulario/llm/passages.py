"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. A chunk boundary follows each word
whose hash is the minimum in a sliding window of ``max_chunk_words`` words, so boundaries depend
only on local content and an insertion does not shift later ones. Short chunks can match by chance,
so each chunk's digest extends over the following chunks until it covers ``min_words`` words. A
digest seen earlier in the corpus therefore indicates a duplicate of that length.

Duplicates rarely align with chunk boundaries. A second pass compares every ``min_words``-word
n-gram around the matching chunks, extending each duplicate to its exact first and last word.

Both passes compare digests and positions rather than text. Each batch of documents is deduplicated
locally first, so even a passage present in every document shuffles only one row per batch.

With the defaults, a duplicate of 52 words is always detected, as is one of 47 words unless it
starts with very short words. Passages under 25 words are never removed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import or_

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.functions.arrays import let
from aulario.llm.batches import map_rows, map_slices, encode_utf8
from aulario.llm.windows import sliding_window_min
from aulario.operators.joins import (
    apply_bloom_filter,
    disable_broadcast,
    split_by_bloom_filter,
)
from aulario.sources.folders import materialize

# UTF-8 lead bytes of U+3000 to U+9FFF: kana and ideographs, which are written without spaces.
_UNSPACED_SCRIPT_LEAD_BYTES = (0xE3, 0xE9)
_BATCH_BYTES = 48 * 2**20
_DOC_KEY_SCHEMA = "place bigint, version bigint"
_RANGES_TYPE = "array<struct<start:int,end:int>>"
# Maximum number of words that fit in the gear hash's 16-byte window.
_HASHED_WORDS = 8


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting on ASCII whitespace and before ideographs."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_break = np.append(
        (data >= _UNSPACED_SCRIPT_LEAD_BYTES[0])
        & (data <= _UNSPACED_SCRIPT_LEAD_BYTES[1]),
        False,
    )
    return np.flatnonzero(next_in_word & (is_break | ~prev_in_word)), np.flatnonzero(
        prev_in_word & (is_break | ~next_in_word)
    )


def _hash_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    spans = (text[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    digests = np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts))
    return (
        digests.view(np.int64),
        starts.astype(np.int32),
        (ends - starts).astype(np.int32),
    )


@dataclass(frozen=True)
class Chunker:
    """Content-defined chunker; ``min_words`` is the minimum length of a duplicate passage."""

    max_chunk_words: int = 10
    min_words: int = 25
    seed: int = 0

    @cached_property
    def _gears(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(
            2**16, size=256, dtype=np.uint16
        )

    def gear_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute ``hash = 2 * hash + gear[byte]`` at each byte; 16 bits give a 16-byte window."""
        hashes = self._gears.take(data)
        for lag in (1, 2, 4, 8):
            hashes[lag:] += hashes[:-lag] << lag
        return hashes

    def cuts(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return chunk boundaries as word offsets, including the start and end of the text."""
        indexed_hashes = word_hashes.astype(np.int64) << 32 | np.arange(
            1, len(word_hashes) + 1
        )
        window_minima = sliding_window_min(indexed_hashes, self.max_chunk_words)
        is_boundary = np.zeros(len(word_hashes) + 1, bool)
        is_boundary[window_minima & 0xFFFFFFFF] = is_boundary[0] = is_boundary[-1] = (
            True
        )
        return np.flatnonzero(is_boundary)

    def digests(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's digest, with the byte offset and length of the span it covers."""
        data = np.frombuffer(text, np.uint8)
        word_starts, word_ends = _words(data)
        boundaries = self.cuts(self.gear_hashes(data)[word_ends - 1])
        span_starts = boundaries[boundaries + self.min_words <= boundaries[-1]]
        span_ends = boundaries[
            np.searchsorted(boundaries, span_starts + self.min_words)
        ]
        if len(span_ends) and span_ends[-1] < boundaries[-1]:
            span_starts = np.append(span_starts, span_starts[-1])
            span_ends = np.append(span_ends, boundaries[-1])
        return _hash_spans(text, word_starts[span_starts], word_ends[span_ends - 1])

    def run_digests(
        self, text: bytes, shared: list, removed: list
    ) -> tuple[np.ndarray, ...]:
        """Like ``digests``, but for each ``min_words``-word n-gram near the ``shared`` ranges.

        N-grams entirely within a ``removed`` range are skipped. A boundary depends only on the
        words within one chunk length and on their hash windows, so a duplicate extending beyond the
        margin would have matched another chunk digest.
        """
        word_starts, word_ends = _words(np.frombuffer(text, np.uint8))
        ends = word_ends[self.min_words - 1 :]
        starts = word_starts[: len(ends)]
        mask = np.zeros(len(ends), bool)
        margin = _HASHED_WORDS + 4 * self.max_chunk_words
        for ranges, padding, include in (shared, margin, True), (removed, 0, False):
            for span in ranges:
                first = starts.searchsorted(span["start"])
                last = ends.searchsorted(span["end"])
                mask[max(0, first - padding) : last + 1 + padding] = include
        return _hash_spans(text, starts[mask], ends[mask])


def _doc_key_columns() -> list[Column]:
    """Return the key columns that identify and order documents; null ids sort last."""
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [sort_key.alias("place"), F.xxhash64("text").alias("version")]


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges, which must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_range], max_ends[np.roll(is_new_range, -1)]


def _deduplicate_batch(
    digest: Callable, places: list, versions: list, *given: list
) -> Iterator[tuple]:
    """Yield each document's spans that are new to this batch, then its locally resolved ranges.

    In resolved ranges, ``settled`` is true for duplicates and false for their first occurrences.
    """
    args_by_doc = dict(zip(zip(places, versions), zip(*given)))
    doc_keys = sorted(args_by_doc)
    doc_spans = [digest(*args_by_doc[doc_key]) for doc_key in doc_keys]
    span_keys = np.concatenate([digests + sizes for digests, _, sizes in doc_spans])
    _, first_indices, counts = np.unique(
        span_keys, return_index=True, return_counts=True
    )
    flags = np.zeros((2, len(span_keys)), bool)
    flags[0, first_indices], flags[1, first_indices] = True, counts > 1
    doc_flags = np.split(
        flags, np.cumsum([len(digests) for digests, _, _ in doc_spans]), axis=1
    )
    for doc_key, (digests, starts, sizes), (is_first, has_duplicates) in zip(
        doc_keys, doc_spans, doc_flags
    ):
        yield *doc_key, None, digests[is_first], starts[is_first], sizes[is_first]
        for is_repeat, mask in (True, ~is_first), (False, has_duplicates):
            if mask.any():
                range_starts, range_ends = _merge_ranges(
                    starts[mask], (starts + sizes)[mask]
                )
                # Use synthetic digests to spread these rows across shuffle partitions.
                yield *doc_key, is_repeat, np.int64(
                    hash(doc_key)
                ) + range_starts, range_starts, range_ends - range_starts


def _merged(place: int, version: int, *packed: list[int]) -> Iterator[tuple]:
    """Yield the union of each list of byte ranges, which are packed as ``start * 2**32 + end``."""
    unions = (
        _merge_ranges(*np.divmod(np.sort(np.array(ranges, np.int64)), 2**32))
        for ranges in packed
    )
    yield place, version, *(
        list(zip(starts.tolist(), ends.tolist())) for starts, ends in unions
    )


def _find_duplicate_spans(texts: DataFrame, digest: Callable) -> DataFrame:
    """Return ``start``, ``end`` and ``is_repeat`` for spans whose digest occurs more than once."""
    schema = f"{_DOC_KEY_SCHEMA}, settled boolean, digest array<bigint>, start array<int>, size array<int>"
    # Sort so that a retried task forms the same batches and emits the same rows.
    sorted_texts = texts.sortWithinPartitions("place", "version")
    spans = map_slices(
        sorted_texts, partial(_deduplicate_batch, digest), schema, _BATCH_BYTES
    )
    position_cols = ["place", "version", "start"]
    digest_window = Window.partitionBy("digest", "size", "settled").orderBy(
        *position_cols
    )
    is_repeat = F.coalesce("settled", F.rank().over(digest_window) > 1)
    has_duplicates = reduce(
        or_, (F.lead(name).over(digest_window) != F.col(name) for name in position_cols)
    )
    return (
        spans.select(
            *spans.columns[:3], F.inline(F.arrays_zip("digest", "start", "size"))
        )
        .withColumns({"is_repeat": is_repeat, "recurs": has_duplicates})
        .filter("settled IS NOT NULL OR is_repeat OR recurs")
        .selectExpr(*position_cols, "start + size AS end", "is_repeat")
    )


def _merge_ranges_per_document(spans: DataFrame, **conditions: Column) -> DataFrame:
    """Merge each document's spans into byte ranges, with one column per named condition."""
    packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    aggregations = (
        F.collect_set(F.when(condition, packed)).alias(name)
        for name, condition in conditions.items()
    )
    schema = ", ".join(
        [_DOC_KEY_SCHEMA, *(f"{name} {_RANGES_TYPE}" for name in conditions)]
    )
    return map_rows(
        spans.groupBy("place", "version").agg(*aggregations), _merged, schema
    )


def _find_ranges_to_remove(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return the byte ranges to delete (``removed``) for each document that has any."""
    texts = docs.select(*_doc_key_columns(), encode_utf8("text").alias("text"))
    is_repeat = F.col("is_repeat")
    chunk_spans = _find_duplicate_spans(texts, chunker.digests)
    chunk_ranges = materialize(
        _merge_ranges_per_document(chunk_spans, shared=F.lit(True), removed=is_repeat),
        "repeats",
    )
    matched_texts = apply_bloom_filter(texts, chunk_ranges, "version").join(
        disable_broadcast(chunk_ranges), ["place", "version"]
    )
    ngram_repeats = _find_duplicate_spans(matched_texts, chunker.run_digests).filter(
        is_repeat
    )
    chunk_repeats = chunk_ranges.select(
        "place", "version", F.inline("removed"), F.lit(True)
    )
    return materialize(
        _merge_ranges_per_document(
            ngram_repeats.union(chunk_repeats), removed=is_repeat
        ),
        "repeats",
    )


def _remove_ranges(text: Column, ranges: Column) -> Column:
    starts = F.concat(F.array(F.lit(0)), ranges["end"])
    ends = F.concat(ranges["start"], F.array(F.octet_length(text)))

    def slice_between_ranges(data: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    parts = let(text.cast("binary"), slice_between_ranges)
    return F.when(ranges.isNull(), text).otherwise(F.array_join(parts, ""))


def _with_deduplicated_text(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each original ``row`` with its deduplicated ``text`` and the ``removed`` ranges."""
    ranges = _find_ranges_to_remove(docs, chunker)
    rows = docs.select(*_doc_key_columns(), F.struct("*").alias("row"))
    candidates, unmatched = split_by_bloom_filter(rows, ranges, "version")
    with_ranges = candidates.join(
        disable_broadcast(ranges), ["place", "version"], "left"
    )
    return with_ranges.unionByName(unmatched.withColumn("removed", F.lit(None))).select(
        "row",
        _remove_ranges(F.col("row.text"), F.col("removed")).alias("text"),
        F.coalesce("removed", F.array()).alias("removed"),
    )


def remove_repeated_passages(
    docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``removed_chars`` and ``removed`` for each row.

    ``removed`` lists the deleted ranges (``start``, ``end``) as UTF-8 byte offsets in the original
    text, and ``removed_chars`` counts their characters. The first occurrence of a passage, ordered
    by ``doc_id`` and then position, is kept. All later ones are removed, even in the same document.

    Null and short texts are returned unchanged. Rows with the same id and text count as one
    document and get the same result. Null ids sort last, and ties on id are broken by a hash of the
    text. Texts are searched in full regardless of length. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    removed_chars = F.coalesce(F.length("row.text") - F.length("text"), F.lit(0)).cast(
        "long"
    )
    return _with_deduplicated_text(docs.select("doc_id", "text"), chunker).select(
        "row.doc_id", "text", removed_chars.alias("removed_chars"), "removed"
    )


def deduplicate_passages(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_repeated_passages``, preserving all other columns.

    Rows that contained only duplicate passages are dropped.
    """
    remaining = _with_deduplicated_text(docs, chunker).filter(
        (F.size("removed") == 0) | F.col("text").rlike(r"\S")
    )
    return remaining.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
