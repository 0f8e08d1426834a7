"""Count term frequencies in a corpus by language and source.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Terms are never
converted to Python objects. Terms of up to 8 or 16 bytes are packed into one or two 64-bit words
and radix-sorted. Longer terms are padded to a power of two, bucketed by width and sorted bytewise.
Sorting groups equal terms into runs, so only the per-run counts are shuffled.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.llm.batches import slice_batches, encode_utf8

BATCH_BYTES = 16 * 2**20
_WORD_DTYPE = np.dtype("<u8")
_MAX_RADIX_SORT_WORDS = 2
# Byte translation table. Zero never occurs in a term, so it serves as both separator and padding.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F else byte | 0x20 if chr(byte) in string.ascii_letters else 0
    for byte in range(256)
)
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], _WORD_DTYPE)
_COUNTS_SCHEMA = "lang binary, source binary, term binary, n_uses int, n_docs int"


def extract_packed_terms(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each width bucket's terms in input order, as rows of words, with their text indices."""
    data = b"\0".join([b"", *texts, bytes(_WORD_DTYPE.itemsize)]).translate(
        _CASE_FOLD_TABLE
    )
    in_term = np.frombuffer(data, np.uint8) != 0
    boundaries = np.flatnonzero(in_term[1:] != in_term[:-1]).astype(np.int32) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    terms_per_text = np.diff(
        starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    doc_indices = np.repeat(np.arange(len(texts), dtype=np.int32), terms_per_text)
    word_at = np.ndarray(
        len(data) - _WORD_DTYPE.itemsize + 1, _WORD_DTYPE, data, strides=(1,)
    )
    width_buckets = np.frexp((lengths - 1) // _WORD_DTYPE.itemsize)[1]
    for bucket in np.flatnonzero(np.bincount(width_buckets)):
        term_indices = np.flatnonzero(width_buckets == bucket)
        word_offsets = np.arange(2**bucket, dtype=np.int32) * _WORD_DTYPE.itemsize
        words = word_at[
            np.minimum(starts[term_indices, None] + word_offsets, len(word_at) - 1)
        ]
        words &= _PREFIX_MASKS[
            np.clip(lengths[term_indices, None] - word_offsets, 0, _WORD_DTYPE.itemsize)
        ]
        yield words, doc_indices[term_indices]


def argsort_rows(words: np.ndarray) -> np.ndarray:
    """Return stable sort indices that make equal rows adjacent."""
    if words.shape[1] > _MAX_RADIX_SORT_WORDS:
        return words.view(f"S{words[0].nbytes}").ravel().argsort(kind="stable")
    order = np.arange(len(words), dtype=np.int32)
    for digits in np.ascontiguousarray(words.view("<u2").T):
        if digits.any():  # NumPy's stable sort of 16-bit integers is a counting sort
            order = order.take(digits.take(order).argsort(kind="stable"))
    return order


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _count_runs(
    words: np.ndarray, doc_indices: np.ndarray, group_ids: np.ndarray
) -> tuple:
    """Return an example document index, the term, and its term and document frequency per group.

    The documents of a group must be contiguous, so that the stable sort keeps them together.
    """
    order = argsort_rows(words)
    words = words.take(order, axis=0)
    doc_indices = doc_indices.take(order)
    is_new_term = np.append(True, (words[1:] != words[:-1]).any(axis=1))
    run_starts = np.flatnonzero(
        is_new_term | _run_start_mask(group_ids.take(doc_indices))
    )
    n_uses = np.diff(run_starts, append=len(words)).astype(np.int32)
    n_docs = np.add.reduceat(
        is_new_term | _run_start_mask(doc_indices), run_starts, dtype=np.int32
    )
    return doc_indices.take(run_starts), words.take(run_starts, axis=0), n_uses, n_docs


def _unpacked(words: np.ndarray) -> pa.Array:
    padded = words.view(np.uint8)
    is_term_byte = padded != 0
    offsets = np.append(0, is_term_byte.sum(axis=1).cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(padded[is_term_byte])]
    return pa.Array.from_buffers(pa.binary(), len(words), buffers)


def _count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
    group_keys = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
    key_to_id = {}
    group_ids = np.array(
        [key_to_id.setdefault(key, len(key_to_id)) for key in group_keys], np.int32
    )
    for words, doc_indices in extract_packed_terms(batch["text"].to_pylist()):
        example_indices, terms, n_uses, n_docs = _count_runs(
            words, doc_indices, group_ids
        )
        group_columns = {
            name: batch[name].take(example_indices) for name in ("lang", "source")
        }
        count_columns = {"term": _unpacked(terms), "n_uses": n_uses, "n_docs": n_docs}
        yield pa.RecordBatch.from_pydict(group_columns | count_columns)


def count_terms(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Count occurrences (``n_uses``) and documents (``n_docs``) per ``lang``, ``source``, ``term``.

    The result is partitioned by language and term. Counts are pre-aggregated, so however common a
    term or source is, each key shuffles at most one row per ``batch_bytes`` of text.

    Nulls in ``lang``, ``source`` and ``text`` are treated as empty strings. Texts and terms are
    never truncated, and duplicate rows are each counted. Other columns are ignored. Empty input
    gives empty output.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, batch_bytes):
            yield from slice_batches(_count_batch(batch))
        pa.default_memory_pool().release_unused()

    key_columns = "lang", "source", "term"
    return (
        docs.select(
            *(encode_utf8(name).alias(name) for name in ("lang", "source", "text"))
        )
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
        .withColumns({name: F.col(name).cast("string") for name in key_columns})
        .repartition("lang", "term")
        .groupBy(*key_columns)
        .agg(F.sum("n_uses").alias("n_uses"), F.sum("n_docs").alias("n_docs"))
    )
