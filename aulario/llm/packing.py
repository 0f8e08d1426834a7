"""Pack document pieces into as few training sequences as possible, without splitting them.

Pieces are hash-partitioned into shards of bounded size, each a representative sample of the input.
Each shard is packed with best-fit decreasing and then improved by local search over its underfull
bins: a piece is moved, or one or two pieces are swapped for one, whenever that increases the sum of
squared bin loads. This concentrates free space in the least-loaded bins until they are empty.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.llm.batches import map_groups
from aulario.operators.joins import disable_broadcast
from aulario.sources.folders import materialize_and_count

# A shard of this size fills thousands of bins, and sharding leaves at most one of them unfinished.
PIECES_PER_SHARD = 16_384


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack lengths in descending order, placing each in the fullest bin that can hold it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def _small_subsets_by_total(lengths: list[int]) -> dict[int, tuple[int, ...]]:
    """Map each total of one or two pieces in a bin to the smallest subset with that total."""
    counts = Counter(lengths)
    pairs = combinations_with_replacement(counts, 2)
    pairs_by_total = {a + b: (a, b) for a, b in pairs if a != b or counts[a] > 1}
    return pairs_by_total | {length: (length,) for length in counts}


def _move_pieces(lengths: Sequence[int], source: list[int], target: list[int]) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)


class _SwapCandidateIndex:
    """Index of the subsets of zero, one or two pieces that each underfull bin can swap out."""

    def __init__(self, bins: list[list[int]], capacity: int) -> None:
        self.bins, self.capacity = bins, capacity
        # One column per candidate: bin index, subset total, remaining bin load and is-pair flag.
        self._offers = np.zeros((4, 1024), np.int64)
        self._used = 0
        self._columns: dict[int, slice] = {}
        for bin_index in range(len(bins)):
            self._post(bin_index)

    def _withdraw(self, bin_index: int) -> None:
        self._offers[2, self._columns.pop(bin_index, slice(0))] = self.capacity

    def _post(self, bin_index: int) -> None:
        self._withdraw(bin_index)
        load = sum(self.bins[bin_index])
        if 0 < load < self.capacity:
            subsets = {0: (), **_small_subsets_by_total(self.bins[bin_index])}.items()
            candidates = [
                (bin_index, total, load - total, len(subset) == 2)
                for total, subset in subsets
            ]
            while self._used + len(candidates) > self._offers.shape[1]:
                self._offers = np.hstack([self._offers, self._offers])
            self._columns[bin_index] = slice(self._used, self._used + len(candidates))
            self._offers[:, self._columns[bin_index]] = np.transpose(candidates)
            self._used += len(candidates)

    def lighten(self, bin_index: int) -> bool:
        """Reduce a bin's load with the swap that most increases the sum of squared loads.

        Return whether an improving swap was found and applied.
        """
        source = self.bins[bin_index]
        subsets = _small_subsets_by_total(self.bins[bin_index])
        # Largest subset total that fits each amount of free space; row 1 is for single pieces only.
        best_fit = np.zeros((2, self.capacity + 1), np.int64)
        best_fit[0, list(subsets)], best_fit[1, source] = list(subsets), source
        best_fit = np.maximum.accumulate(best_fit, axis=1).ravel()
        target_index, incoming, load, is_pair = self._offers[:, : self._used]
        outgoing = best_fit.take(self.capacity - load + is_pair * (self.capacity + 1))
        eligible = np.flatnonzero(outgoing > incoming)
        target_index, incoming, load, outgoing = (
            row[eligible] for row in (target_index, incoming, load, outgoing)
        )
        gain = (
            (outgoing - incoming)
            * (load + outgoing - sum(source))
            * (target_index != bin_index)
        )
        if not len(gain) or gain.max() <= 0:
            return False
        best = gain.argmax()
        target = self.bins[target_index[best]]
        _move_pieces(
            _small_subsets_by_total(target).get(incoming[best], ()), target, source
        )
        _move_pieces(subsets[outgoing[best]], source, target)
        self._post(bin_index)
        self._post(target_index[best])
        return True


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Swap pieces between bins, starting with the least-loaded bin.

    Stop when no swap improves the packing or the bin count reaches its lower bound.
    """
    bins = [list(bin_lengths) for bin_lengths in bins if bin_lengths]
    min_bins = math.ceil(sum(map(sum, bins)) / capacity)
    changed = True
    while changed and len(bins) > min_bins:
        swap_index = _SwapCandidateIndex(bins, capacity)
        changed = False
        for bin_index in sorted(range(len(bins)), key=lambda i: sum(bins[i])):
            while 0 < sum(bins[bin_index]) < capacity and swap_index.lighten(bin_index):
                changed = True
        bins = [bin_lengths for bin_lengths in bins if bin_lengths]
    return bins


def _pack_shard(
    capacity: int, numbers: list[int], lengths: list[int]
) -> Iterator[tuple]:
    """Yield each piece's ID, sequence ID and offset. A sequence uses the ID of its first piece."""
    ids_by_length: dict[int, list[int]] = {}
    for piece_id, length in sorted(zip(numbers, lengths), reverse=True):
        ids_by_length.setdefault(length, []).append(piece_id)
    for bin_lengths in improve_packing(
        best_fit_decreasing(lengths, capacity), capacity
    ):
        sequence_id = ids_by_length[bin_lengths[0]][-1]
        offset = 0
        for length in bin_lengths:
            yield ids_by_length[length].pop(), sequence_id, offset
            offset += length


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Only ``length`` is read. A piece whose length is null, not positive or at least ``capacity``
    gets its own sequence. Duplicate rows are treated as separate pieces. Existing ``sequence_id``
    and ``offset`` columns are overwritten. Empty input produces empty output.
    """
    numbered_df = pieces.select(
        F.monotonically_increasing_id().alias("number"),
        "length",
        F.struct("*").alias("row"),
    )
    numbered_df, n_pieces = materialize_and_count(numbered_df, "pieces")
    shard = F.pmod(
        F.xxhash64("number"), F.lit(max(1, math.ceil(n_pieces / shard_pieces)))
    )
    packable_df = numbered_df.filter(F.col("length").between(1, capacity - 1))
    assignments_df = map_groups(
        packable_df.select(shard.alias("shard"), "number", "length"),
        ["shard"],
        partial(_pack_shard, capacity),
        "number bigint, sequence_id bigint, offset bigint",
        merge_small=False,
    )
    packed_row = (
        F.col("row")
        .withField("sequence_id", F.coalesce("sequence_id", "number"))
        .withField("offset", F.coalesce("offset", F.lit(0)))
    )
    joined_df = numbered_df.join(disable_broadcast(assignments_df), "number", "left")
    return joined_df.select(packed_row.alias("row")).select("row.*")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
