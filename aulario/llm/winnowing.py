"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Comparison ignores whitespace and ASCII case. Each k-gram (``k`` consecutive characters) gets a
rolling hash, and the minimum of every ``window`` consecutive hashes is selected, taking the
rightmost on ties. Two texts with a common substring of ``k + window - 1`` characters are guaranteed
to share a hash, and matches shorter than ``k`` are ignored. Positions are retained, so a shared
hash locates the match in both texts.

All operations are row-wise and require no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.llm.batches import to_code_points, decoded, encode_utf8
from aulario.llm.windows import sliding_window_min

FINGERPRINT_TYPE = "struct<hashes:array<bigint>,positions:array<int>>"
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_BATCH = 2**14
# Reserve the low bits of each hash for its position, so the pair compares as a single integer.
_POSITION_BITS = 16
_MAX_POSITION = np.uint64(2**_POSITION_BITS - 1)


def _powers(base: int) -> np.ndarray:
    return np.full(2**_POSITION_BITS, base, np.uint64).cumprod()


@dataclass(frozen=True)
class Winnower:
    """Winnows text with noise threshold ``k`` and size ``window``.

    The defaults guarantee a match for common substrings of at least 50 characters.
    """

    k: int = 16
    window: int = 35

    def __post_init__(self) -> None:
        if min(self.k, self.window) < 1 or self.k + self.window > _WINDOWS_PER_BATCH:
            raise ValueError(
                f"k and window must be positive, {_WINDOWS_PER_BATCH} at most in all"
            )

    @cached_property
    def _scales(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        reversed_positions = np.arange(2**_POSITION_BITS, dtype=np.uint64)[::-1].copy()
        return (
            _powers(pow(_HASH_BASE, -1, 2**64)),
            _powers(_HASH_BASE),
            reversed_positions,
        )

    @cached_property
    def _folded(self) -> np.ndarray:
        """A lookup table from code point to normalized value, with 0 for whitespace."""
        table = np.arange(1, 0x110001, dtype=np.uint32)
        table[ord("A") : ord("Z") + 1] += 32
        table[
            [code_point for code_point in range(0x3001) if chr(code_point).isspace()]
        ] = 0
        return table

    def rolling_hashes(self, characters: np.ndarray) -> np.ndarray:
        """Return the Karp-Rabin hash of each k-gram, or of the whole input if shorter than ``k``."""
        inverse_powers, powers, _ = self._scales
        size = len(characters)
        k = min(self.k, len(characters))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(characters * inverse_powers[:size], out=prefix_sums[1:])
        return (prefix_sums[k:] - prefix_sums[:-k]) * powers[
            k : size + 1
        ] & ~_MAX_POSITION

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes of a text and the code point offsets of their k-grams."""
        normalized = self._folded.take(to_code_points(text))
        source_offsets = np.flatnonzero(normalized != 0)
        characters = normalized.take(source_offsets)
        span = self.k + self.window - 1
        hashes = [np.empty(0, np.uint64)]
        indices = [np.empty(0, np.int64)]
        n_windows = max(len(characters) - span + 1, min(len(characters), 1))
        for start in range(0, n_windows, _WINDOWS_PER_BATCH):
            batch_hashes = self.rolling_hashes(
                characters[start : start + _WINDOWS_PER_BATCH + span - 1]
            )
            batch_hashes |= self._scales[2][: len(batch_hashes)]
            minima = sliding_window_min(
                batch_hashes, min(self.window, len(batch_hashes))
            )
            minima = minima[np.concatenate(([True], minima[1:] != minima[:-1]))]
            batch_indices = (~minima & _MAX_POSITION).view(np.int64) + start
            n_duplicates = int(start > 0 and batch_indices[0] == indices[-1][-1])
            hashes.append(minima[n_duplicates:] >> np.uint64(_POSITION_BITS))
            indices.append(batch_indices[n_duplicates:])
        positions = source_offsets[np.concatenate(indices)].astype(np.int32)
        return np.concatenate(hashes).view(np.int64), positions


def fingerprint(text: Column | str, winnower: Winnower = Winnower()) -> Column:
    """Return a text's ``hashes`` and ``positions`` (zero-based code point offsets), in text order.

    A null or blank text has no hashes. Any other text has at least one, however short it is.
    """

    def winnow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            fingerprints = [winnower.select(decoded(text.as_py())) for text in texts]
            hashes = pa.array([fp[0] for fp in fingerprints], pa.list_(pa.int64()))
            positions = pa.array([fp[1] for fp in fingerprints], pa.list_(pa.int32()))
            yield pa.StructArray.from_arrays(
                [hashes, positions], ["hashes", "positions"]
            )

    # The UDF is deterministic; the flag stops the optimizer from duplicating the call at each use.
    return F.arrow_udf(winnow, FINGERPRINT_TYPE).asNondeterministic()(encode_utf8(text))


def fingerprint_documents(
    docs: DataFrame, winnower: Winnower = Winnower()
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, regardless of id; ignore other columns."""
    return docs.select("doc_id", fingerprint("text", winnower).alias("fingerprint"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1.0 if both are empty."""
    n_left, n_right = (
        F.size(F.array_distinct(side["hashes"])) for side in (left, right)
    )
    n_union = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(n_left + n_right - n_union, n_union), F.lit(1.0))


def shared_positions(left: Column, right: Column) -> Column:
    """Return each shared hash's ``position`` in ``left`` and first ``other_position`` in ``right``.

    A null fingerprint, such as one from an outer join, has no matches.
    """

    def to_entries(fp: pa.StructScalar) -> list[tuple[int, int]]:
        return list(zip(*fp.as_py().values())) if fp.is_valid else []

    # Use a UDF because Spark's array and map lookups are linear, making this quadratic on long texts.
    def match_hashes(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        matches = []
        for left_entries, right_entries in zip(
            map(to_entries, left_batch), map(to_entries, right_batch)
        ):
            first_positions = dict(reversed(right_entries))
            matches.append(
                [
                    (pos, first_positions[h])
                    for h, pos in left_entries
                    if h in first_positions
                ]
            )
        pair_type = pa.struct({"position": pa.int32(), "other_position": pa.int32()})
        return pa.array(matches, pa.list_(pair_type))

    return F.arrow_udf(match_hashes, "array<struct<position:int,other_position:int>>")(
        left, right
    )


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as ``hashes@positions``, with each list comma-separated."""
    arrays = (
        fingerprint_col[name].cast("array<string>") for name in ("hashes", "positions")
    )
    return F.concat_ws("@", *(F.array_join(values, ",") for values in arrays))
