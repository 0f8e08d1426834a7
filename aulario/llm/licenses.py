"""Detect license notices using conditional compression.

For each template, the text is split into overlapping blocks of words. Each block is compressed
twice: on its own, and with the template as a raw Zstandard dictionary. The saving approximates how
much of the template the block contains, regardless of line breaks and comment markers. Templates
are ranked by saving, and the candidates are verified by exact word-level alignment.

A pigeonhole filter avoids compressing most blocks. If a notice differs from its template in at most
d words, it contains at least one of d + 1 template segments verbatim. Blocks that contain no
segment can therefore be skipped without affecting the results.

Each text is scanned in the task that reads it, so no shuffle is needed.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.llm.batches import decoded, map_slices, cache_per_worker, encode_utf8
from aulario.llm.license_texts import (
    DISCRIMINATIVE_WORDS,
    NEGATION_PATTERN,
    VERSION_SUFFIX_PATTERN,
    TEMPLATES,
)

_WORD_PATTERN = re.compile(r"[^\W_]+(?:\.\d+)*")
_DENIAL = re.compile(rf"(?i){NEGATION_PATTERN}[^\w.!?;]+\Z")
_RIDER = re.compile(f"(?i){VERSION_SUFFIX_PATTERN}")
_NEGATION_WINDOW_WORDS = 6
# This mode leaves literals uncompressed, so any saving comes from dictionary matches only.
_MATCH_ONLY_PARAMS = {
    "strategy": zstandard.STRATEGY_FAST,
    "target_length": 1,
    "min_match": 4,
}
# Without padding, incompressible blocks are stored raw, which would hide small savings.
_PADDING = b"\0" * 64
_NOTICE_TYPE = (
    "struct<license:string,start:int,end:int,saving:double,confirmed:boolean,"
    "differences:array<struct<expected:string,found:string>>>"
)


class Notice(NamedTuple):
    """A template match with code point offsets; ``saving`` is about 1 for a full match."""

    license: str
    start: int
    end: int
    saving: float
    confirmed: bool
    differences: list[tuple[str | None, str | None]]


def align(
    template: Sequence[str], block: Sequence[str]
) -> tuple[int, int, list[tuple]]:
    """Find the span ``block[start:end]`` with the minimum word edit distance to the template.

    Returns ``(start, end, differences)``. Each difference is an (expected, found) pair, with None
    for a word that is missing on one side.
    """
    words = np.array(block, object)
    columns = np.arange(len(block) + 1)
    edits = np.zeros((len(template) + 1, len(block) + 1), np.int32)
    for row, expected in enumerate(template, start=1):
        edits[row] = edits[row - 1] + 1
        np.minimum(
            edits[row, 1:],
            edits[row - 1, :-1] + (words != expected),
            out=edits[row, 1:],
        )
        edits[row] = np.minimum.accumulate(edits[row] - columns) + columns
    row, differences = len(template), []
    end = int(edits[row].argmin())
    if end < len(block) and edits[row - 1, end] + 1 == edits[row, end]:
        end += (
            1  # Report a mismatched last word as a substitution rather than a deletion
        )
    col = end
    while row:
        is_mismatch = col > 0 and template[row - 1] != block[col - 1]
        if col and edits[row, col] == edits[row - 1, col - 1] + is_mismatch:
            differences += [(template[row - 1], block[col - 1])] * is_mismatch
            row, col = row - 1, col - 1
        elif edits[row, col] == edits[row - 1, col] + 1:
            differences.append((template[row - 1], None))
            row -= 1
        else:
            differences.append((None, block[col - 1]))
            col -= 1
    return col, end, differences[::-1]


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    padded = _PADDING + dictionary + _PADDING
    raw_dict = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=12, **_MATCH_ONLY_PARAMS
    )
    raw_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=parameters)


def _encode_block(words: Sequence[str]) -> bytes:
    return _PADDING + f" {' '.join(words)} ".encode() + _PADDING


def _pieces(words: Sequence[str]) -> list[Sequence[str]]:
    """Split into d + 1 segments for d allowed edits, keeping the shortest as long as possible."""
    n_segments = len(words) // 3 + 1
    sizes = [(len(words) + i) // n_segments for i in range(n_segments)]
    boundaries = (
        accumulate(sizes[shift:] + sizes[:shift], initial=0)
        for shift in range(n_segments)
    )
    splits = (
        [words[start:end] for start, end in pairwise(offsets)] for offsets in boundaries
    )
    return max(
        splits, key=lambda segments: min(len("".join(segment)) for segment in segments)
    )


class _Template:
    def __init__(
        self, name: str, words: list[str], baseline_compressor: zstandard.ZstdCompressor
    ) -> None:
        self.name = name
        self.words = words
        self.slack = len(words) // 3
        encoded = _encode_block(words)
        self.compress = _build_compressor(encoded).compress
        self.full_saving = max(
            1, len(baseline_compressor.compress(encoded)) - len(self.compress(encoded))
        )
        # Block n covers strides n and n + 1, so every notice is fully contained in some block.
        self.stride = len(words) + self.slack

    def matches(
        self, words: list[str], block_start: int, block_end: int
    ) -> Iterator[tuple]:
        """Yield the block's spans within ``slack`` edits of the template, best match first."""
        block = words[block_start:block_end]
        vocabulary = set(block)
        if sum(word not in vocabulary for word in self.words) <= self.slack:
            start, end, differences = align(self.words, block)
            if len(differences) <= self.slack:
                yield block_start + start, block_start + end, differences
                yield from self.matches(words, block_start, block_start + start)
                yield from self.matches(words, block_start + end, block_end)


class LicenseScanner:
    """Search a text for ``templates``, given as (identifier, template text) pairs.

    A template is a candidate if its compression saving on a block is at least ``min_saving`` times
    the saving on its own text. A match is confirmed if the fraction of differing words is at most
    ``max_differences``, none of them is a number or in ``discriminative_words``, and there is no
    adjacent negation or version suffix. Other candidates that differ in up to a third of their
    words are reported as unconfirmed.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        discriminative_words: Sequence[str] = DISCRIMINATIVE_WORDS,
        min_saving: float = 0.4,
        max_differences: float = 0.1,
    ) -> None:
        self._decisive = frozenset(discriminative_words)
        self._min_saving = min_saving
        self._max_differences = max_differences
        self._wordings = [
            (name, _WORD_PATTERN.findall(text.lower())) for name, text in templates
        ]
        # Inverted index: first word -> segment -> indices of the templates that contain it.
        self._pieces: dict[str, dict[tuple, list[int]]] = {}
        for template_idx, (identifier, words) in enumerate(self._wordings):
            if not words:
                raise ValueError(f"a wording of {identifier} has no words")
            for segment in _pieces(words):
                self._pieces.setdefault(segment[0], {}).setdefault(
                    tuple(segment), []
                ).append(template_idx)

    def __getstate__(self) -> dict:
        """Exclude the compressors, which cannot be pickled; each worker rebuilds them."""
        return {
            key: vars(self)[key]
            for key in vars(self).keys() - {"_unaided", "_templates"}
        }

    @cached_property
    def _unaided(self) -> zstandard.ZstdCompressor:
        return _build_compressor(b"")

    @cached_property
    def _templates(self) -> list[_Template]:
        return [_Template(*entry, self._unaided) for entry in self._wordings]

    def candidate_blocks(self, words: list[str]) -> set[tuple[int, int]]:
        """Return (template index, block index) pairs for blocks containing a template segment."""
        blocks = set()
        for pos, word in enumerate(words):
            for segment, template_indices in (
                self._pieces[word].items() if word in self._pieces else ()
            ):
                if tuple(words[pos : pos + len(segment)]) == segment:
                    strides = (
                        (idx, pos // self._templates[idx].stride)
                        for idx in template_indices
                    )
                    blocks.update(
                        (idx, max(0, stride_idx - n))
                        for idx, stride_idx in strides
                        for n in (0, 1)
                    )
        return blocks

    def _winners(
        self, words: list[str], blocks: Iterable[tuple[int, int]]
    ) -> list[tuple]:
        """Return (saving, template, start, end) for blocks reaching ``min_saving``, best first."""

        @cache
        def encode_and_measure(start: int, end: int) -> tuple[bytes, int]:
            data = _encode_block(words[start:end])
            return data, len(self._unaided.compress(data))

        candidates = []
        for template_idx, block_idx in sorted(blocks):
            template = self._templates[template_idx]
            data, baseline_size = encode_and_measure(
                *(
                    bounds := (
                        block_idx * template.stride,
                        (block_idx + 2) * template.stride,
                    )
                )
            )
            if (
                saving := (baseline_size - len(template.compress(data)))
                / template.full_saving
            ) >= self._min_saving:
                candidates.append((round(saving, 3), template, *bounds))
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _confirms(self, template: _Template, differences: list[tuple]) -> bool:
        changed_words = {
            word for difference in differences for word in difference if word
        }
        return (
            len(differences) <= self._max_differences * len(template.words)
            and changed_words.isdisjoint(self._decisive)
            and not any(map(str.isdigit, "".join(changed_words)))
        )

    def has_candidates(self, texts: list[str]) -> list[bool]:
        """Return whether each text may have ``candidate_blocks``, without tokenizing it."""
        segments = (segment for bucket in self._pieces.values() for segment in bucket)
        pattern = "|".join(
            "[^a-z0-9]+".join(map(re.escape, segment)) for segment in segments
        )
        return pc.match_substring_regex(
            pa.array(texts), pattern, ignore_case=True
        ).to_pylist()

    def scan(self, text: str) -> list[Notice]:
        """Return the notices in a text, ordered by position.

        Among overlapping matches, keep the one with the highest score (matching words minus twice
        the differences). Ties are broken by longer span, then higher saving, then license name.
        """
        ranked_notices = []
        spans = list(_WORD_PATTERN.finditer(text))
        words = [span[0].lower() for span in spans]
        for saving, template, *bounds in self._winners(
            words, self.candidate_blocks(words)
        ):
            for word_start, word_end, differences in template.matches(words, *bounds):
                start, end = spans[word_start].start(), spans[word_end - 1].end()
                negation = _DENIAL.search(
                    text,
                    spans[max(0, word_start - _NEGATION_WINDOW_WORDS)].start(),
                    start,
                )
                qualifiers = [
                    match[0].strip(" ,\n")
                    for match in (negation, _RIDER.match(text, end))
                    if match
                ]
                confirmed = self._confirms(template, differences) and not qualifiers
                rank = (
                    3 * len(differences) - len(template.words),
                    word_start - word_end,
                    -saving,
                )
                differences += [(None, qualifier.lower()) for qualifier in qualifiers]
                notice = Notice(
                    template.name, start, end, saving, confirmed, differences
                )
                ranked_notices.append((rank, notice))
        notices, covered = [], bytearray(len(text))
        for _, candidate in sorted(
            ranked_notices, key=lambda entry: (entry[0], entry[1][:3])
        ):
            if 1 not in covered[candidate.start : candidate.end]:
                covered[candidate.start : candidate.end] = b"\1" * (
                    candidate.end - candidate.start
                )
                notices.append(candidate)
        return sorted(notices, key=lambda n: n.start)


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Return ``doc_id``, the sorted confirmed ``licenses`` and all ``notices`` for each row.

    Each notice has the fields of ``Notice``. An unconfirmed notice resembles a license but deviates
    from it as listed in ``differences``. Null and empty texts produce empty lists, and long texts
    are never truncated. Rows are scanned independently, including those with null or duplicate
    IDs. Other columns are ignored, and empty input produces empty output.
    """
    get_scanner = cache_per_worker(docs.sparkSession, scanner or LicenseScanner())

    def scan_batch(doc_ids: list, raw_texts: list) -> Iterator[tuple]:
        texts = list(map(decoded, raw_texts))
        worker_scanner = get_scanner()
        for doc_id, text, is_candidate in zip(
            doc_ids, texts, worker_scanner.has_candidates(texts)
        ):
            notices = worker_scanner.scan(text) if is_candidate else []
            yield doc_id, sorted(
                {notice.license for notice in notices if notice.confirmed}
            ), notices

    schema = f"doc_id bigint, licenses array<string>, notices array<{_NOTICE_TYPE}>"
    return map_slices(
        docs.select(F.col("doc_id").cast("long"), encode_utf8("text")),
        scan_batch,
        schema,
    )
