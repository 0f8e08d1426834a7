"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each document is indexed under one *token* per coordinate, which combines the coordinate with its
minimum. Two documents collide on a token with probability equal to their Jaccard similarity, so
only pairs with at least ``min_matches`` collisions are verified. Two optimizations avoid most of
the counting:

* **Prefix filtering.** With tokens ordered from rare to common, such a pair must collide within the
  first ``prefix_length`` tokens of both documents. Only those tokens are indexed, which excludes
  most boilerplate.
* **Skipping.** A probe merges only its short prefix posting lists, skips entries that are already
  in its component, and looks up collisions in all other lists directly.

Each posting list is assigned to its *leader*, the document on it with the most common tokens, so
that a document is shuffled to few tasks. A leader's followers are first joined within blocks, which
connects a large duplicate cluster in linear time. Only followers outside that cluster are then
joined across blocks. Collisions are counted on a compact signature of one byte per coordinate, and
full texts are fetched only for documents with a candidate match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from itertools import accumulate, compress

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.llm.batches import map_groups, map_rows, encode_utf8
from aulario.llm.blocks import tile_self_join, assign_leader_blocks
from aulario.llm.components import connected_components
from aulario.operators.joins import (
    broadcast_join_if_small,
    apply_bloom_filter,
    disable_broadcast,
    split_by_bloom_filter,
    with_group_totals,
)
from aulario.sources.folders import MaterializeFn, materialize, workspace

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_PRODUCTS = 2**17
# Fixed weight added to each document's shingle count; bounds the pairs in a block of short texts.
_BASE_DOCUMENT_WEIGHT = 4096
# IDs may be duplicated, so a text is keyed by both its ID and its content hash.
_TEXT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingles
    is at least ``threshold``. The false negative rate is at most ``miss_rate`` for a pair exactly
    at the threshold, and much lower for more similar pairs. Each task compares about
    ``block_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_shingles: int = 2**20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and a shingle needs a word")

    @cached_property
    def min_matches(self) -> int:
        """The highest collision count that can be required without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    @property
    def prefix_length(self) -> int:
        """The prefix size that guarantees a matching document shares at least one prefix token."""
        return self.coordinates - self.min_matches + 1

    @property
    def radix(self) -> int:
        """The modulus that recovers a token's coordinate: ``token % radix``."""
        return 2 ** self.coordinates.bit_length()

    @cached_property
    def _permutations(self) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        return rng.integers(2**32, size=(self.coordinates, 1), dtype=np.uint32) | 1

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes; a text shorter than a shingle gets one."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        if not width:
            return word_hashes
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                hashes ^ hashes >> np.uint64(29)
            ) * _HASH_MULTIPLIER + word_hashes[offset:][: len(hashes)]
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one token per coordinate, packing its minimum shingle and the coordinate index."""
        if not len(shingles):
            return np.empty(0, np.int64)
        keys = shingles.astype(np.uint32)
        chunk_size = max(1, _CHUNK_PRODUCTS // len(shingles))
        chunks = (
            self._permutations[i : i + chunk_size]
            for i in range(0, self.coordinates, chunk_size)
        )
        min_shingles = shingles[
            np.concatenate([(chunk * keys).argmin(axis=1) for chunk in chunks])
        ]
        return min_shingles.view(np.int64) * self.radix + np.arange(self.coordinates)

    def are_linked(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold for each pair, given its overlap and summed set sizes."""
        numerator, denominator = self._ratio
        return overlaps * denominator >= (size_sums - overlaps) * numerator


class _ShingleSets:
    """The shingle sets of one block, excluding shingles that occur in only one set."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(shingles) for shingles in sets])
        all_shingles = np.concatenate(sets)
        _, shingle_ids, doc_freq = np.unique(
            all_shingles, return_inverse=True, return_counts=True
        )
        ids_per_set = np.split(shingle_ids, self.sizes.cumsum()[:-1])
        self.shared = [ids[doc_freq[ids] > 1] for ids in ids_per_set]
        self.n_shared = np.array([len(ids) for ids in self.shared])
        self._marks = np.zeros(len(doc_freq), bool)

    def common(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the probe's intersection size with each candidate; each needs a shared shingle."""
        self._marks[self.shared[probe]] = True
        hits = self._marks[
            np.concatenate([self.shared[candidate] for candidate in candidates])
        ]
        self._marks[self.shared[probe]] = False
        lengths = self.n_shared[candidates]
        return np.add.reduceat(hits, lengths.cumsum() - lengths, dtype=np.int64)


class _InvertedIndex:
    """The posting lists of one block; members of the same component have equal ``nodes`` values."""

    def __init__(
        self, rule: MinHashConfig, nodes: list[int], briefs: list[bytes]
    ) -> None:
        self.nodes = np.array(nodes)
        self._min_matches = rule.min_matches
        self._briefs = np.frombuffer(b"".join(briefs), np.uint8).reshape(len(nodes), -1)
        # All posting lists come from one leader's signature, so the coordinate is a unique key.
        self._lists = np.zeros((rule.coordinates, len(nodes)), bool)

    def post(self, member: int, lists: list[int]) -> np.ndarray:
        """Index a member and return earlier matches from other components, most similar first."""
        candidates = np.flatnonzero(
            self._lists[lists].any(axis=0) & (self.nodes != self.nodes[member])
        )
        self._lists[lists, member] = True
        collisions = (self._briefs[candidates] == self._briefs[member]).sum(axis=1)
        return candidates[
            np.argsort(-collisions)[: np.sum(collisions >= self._min_matches)]
        ]


def _screen_candidates(rule: MinHashConfig, seats: list[dict]) -> Iterator[tuple]:
    """Return the rows of a block whose compact signature matches at least one other row."""
    index = _InvertedIndex(
        rule, [row["node"] for row in seats], [row["brief"] for row in seats]
    )
    has_match = np.zeros(len(seats), bool)
    for probe, row in enumerate(seats):
        matches = index.post(probe, row["lists"])
        has_match[matches] = has_match[probe] = len(matches) > 0
    return zip(compress(seats, has_match))


def _verify_candidates(
    rule: MinHashConfig, nodes: list, lists: list, briefs: list, texts: list
) -> Iterator[tuple]:
    """Yield verified edges between ``nodes`` that form a spanning forest of a block's matches."""
    index = _InvertedIndex(rule, nodes, briefs)
    shingle_sets = _ShingleSets(list(map(rule.shingles, texts)))
    component_ids = index.nodes
    for probe, probe_lists in enumerate(lists):
        matches = index.post(probe, probe_lists)
        max_overlaps = np.minimum(
            shingle_sets.n_shared[matches], shingle_sets.n_shared[probe]
        )
        pending = matches[
            rule.are_linked(
                max_overlaps, shingle_sets.sizes[matches] + shingle_sets.sizes[probe]
            )
        ]
        batch_size = 1
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 8 * batch_size
            overlaps = shingle_sets.common(probe, batch)
            for neighbor in batch[
                rule.are_linked(
                    overlaps, shingle_sets.sizes[batch] + shingle_sets.sizes[probe]
                )
            ]:
                if component_ids[neighbor] != component_ids[probe]:
                    low, high = sorted(
                        (int(component_ids[neighbor]), int(component_ids[probe]))
                    )
                    component_ids[component_ids == high] = low
                    yield high, low
            pending = pending[component_ids[pending] != component_ids[probe]]


def _compute_sketches(texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    def compute_sketch(
        doc_id: int | None, version: int, text: bytes
    ) -> Iterator[tuple]:
        shingles = rule.shingles(text)
        digest = xxhash.xxh3_128_digest(shingles)
        yield doc_id, version, len(shingles), digest, rule.signature(shingles)

    schema = "doc_id bigint, version bigint, n_shingles bigint, digest binary, tokens array<bigint>"
    return map_rows(texts, compute_sketch, schema).withColumn(
        "member", F.monotonically_increasing_id()
    )


def _filter_shared_prefixes(sketches: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Keep members with at least one prefix token that also occurs in another member."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    singletons = (
        valid_sketches.select("member", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("holders"), F.min("member").alias("member"))
        .filter("holders = 1")
        .groupBy("member")
        .count()
        .filter(F.col("count") >= rule.prefix_length)
    )
    candidates = valid_sketches.join(
        disable_broadcast(singletons), "member", "left_anti"
    )
    return candidates.select("member", "doc_id", "digest")


def _compute_shared_prefixes(members: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return each member's shared prefix tokens and total shared-token frequency (``typical``)."""
    postings = members.select("member", F.explode("tokens").alias("token"))
    ranks = F.collect_list(
        F.col("holders") * rule.radix + F.pmod("token", F.lit(rule.radix))
    )
    n_unshared = rule.coordinates - F.size("ranks")
    prefix = F.slice("ranks", 1, F.greatest(rule.prefix_length - n_unshared, F.lit(0)))
    tokens = F.transform(prefix, lambda rank: F.col("tokens")[rank % rule.radix])
    return (
        with_group_totals(postings, ["token"], ["member"], holders=(F.sum, F.lit(1)))
        .filter("holders > 1")
        .groupBy("member")
        .agg(F.sort_array(ranks).alias("ranks"), F.sum("holders").alias("typical"))
        .join(disable_broadcast(members), "member")
        .select("member", "typical", F.explode(tokens).alias("token"))
    )


def _assign_leaders(
    prefixes: DataFrame, members: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return one row per member and ``leader``.

    ``lists`` holds the posting lists they share and ``brief`` the member's compact signature.
    """
    leader_agg = (F.max, F.struct("typical", "member"))
    count_agg = (F.sum, F.lit(1))
    top_bytes = F.transform(
        "tokens", lambda token: F.lpad(F.hex(token), 16, "0").substr(1, 2)
    )
    enriched_members = members.withColumns(
        {"node": F.col("doc_id"), "brief": F.unhex(F.array_join(top_bytes, ""))}
    )
    return (
        with_group_totals(
            prefixes, ["token"], ["member"], best=leader_agg, entries=count_agg
        )
        .filter("entries > 1")
        .groupBy(F.col("best.member").alias("leader"), "member")
        .agg(
            F.collect_list(F.pmod("token", F.lit(rule.radix)).cast("short")).alias(
                "lists"
            )
        )
        .join(disable_broadcast(enriched_members.drop("tokens")), "member")
    )


def _member_weight(rule: MinHashConfig) -> Column:
    return F.least(
        F.col("n_shingles") + _BASE_DOCUMENT_WEIGHT, F.lit(rule.block_shingles)
    )


def _links(
    seats: DataFrame,
    key: list,
    texts: DataFrame,
    rule: MinHashConfig,
    checkpoint: MaterializeFn,
) -> DataFrame:
    """Return edges by counting collisions per ``key`` group and verifying matches on full texts."""
    row_struct = F.struct(*key, *_TEXT_KEY, "node", "lists", "brief").alias("seat")
    packed = seats.select(*key, row_struct)
    schema = f"seat {packed.schema['seat'].dataType.simpleString()}"
    candidates = checkpoint(
        map_groups(packed, key, partial(_screen_candidates, rule), schema).select(
            "seat.*"
        )
    )
    candidate_texts = apply_bloom_filter(texts, candidates, "doc_id").dropDuplicates(
        _TEXT_KEY
    )
    joined = candidates.join(disable_broadcast(candidate_texts), _TEXT_KEY).drop(
        *_TEXT_KEY
    )
    return checkpoint(
        map_groups(
            joined, key, partial(_verify_candidates, rule), "src bigint, dst bigint"
        )
    )


def _build_cross_block_tiles(
    seats: DataFrame, roots: DataFrame, rule: MinHashConfig, checkpoint: MaterializeFn
) -> DataFrame:
    """Build self-join tiles for leaders whose followers span multiple blocks.

    Each leader's largest component is already connected and needs no internal comparisons.
    """
    deduplicated = seats.filter("member != leader OR block = 0").drop("block")
    labeled = checkpoint(
        deduplicated.join(roots, "node", "left").withColumn(
            "node", F.coalesce("root", "node")
        )
    )
    component_sizes = labeled.groupBy("leader", "node").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "node"))["node"].alias("largest")
    )
    with_largest = broadcast_join_if_small(labeled, largest, ["leader"], ["member"])
    in_largest = F.col("node") == F.col("largest")
    return tile_self_join(
        with_largest,
        "leader",
        "member",
        in_largest,
        _member_weight(rule),
        rule.block_shingles,
    )


def near_duplicate_groups(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Texts are split on ASCII whitespace and only A-Z is lowercased. Every edge is verified on the
    full shingle sets. ``component_id`` is the minimum ``doc_id`` in the connected component, and
    the document with that ID is marked ``kept``.

    A null or blank text has no shingles and matches nothing. Rows with the same ``doc_id`` are
    treated as one document, which can match through any of its texts. A row with a null ``doc_id``
    matches nothing and is kept, with a null component. Long texts are never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text"), encode_utf8("text")
    )
    texts = texts.toDF(*_TEXT_KEY, "text")
    with workspace(docs.sparkSession, "minhash") as checkpoint:
        sketches = checkpoint(_compute_sketches(texts, rule))
        # Deduplicate identical shingle sets so that only one representative enters the join.
        candidates = checkpoint(_filter_shared_prefixes(sketches, rule))
        first_agg = (F.min, F.struct("doc_id", "member"))
        exact_groups = checkpoint(
            with_group_totals(candidates, ["digest"], ["member"], first=first_agg)
        )
        representatives = exact_groups.filter("member = first.member").select("member")
        members = apply_bloom_filter(sketches.drop("digest"), representatives, "member")
        members = checkpoint(members.join(representatives, "member", "left_semi"))
        followers = checkpoint(
            _assign_leaders(
                checkpoint(_compute_shared_prefixes(members, rule)), members, rule
            )
        )
        assignments = assign_leader_blocks(
            followers, "leader", "member", _member_weight(rule), rule.block_shingles
        )
        block_rows = checkpoint(assignments)
        edges = _links(block_rows, ["leader", "block"], texts, rule, checkpoint)
        roots = connected_components(
            edges.union(exact_groups.select("doc_id", "first.doc_id"))
        )
        if not (multi_block_rows := block_rows.filter("n_blocks > 1")).isEmpty():
            tiles = _build_cross_block_tiles(multi_block_rows, roots, rule, checkpoint)
            edges = _links(tiles, ["leader", "low", "high"], texts, rule, checkpoint)
            roots = connected_components(edges.union(roots))
        labeled = sketches.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        groups = labeled.selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per group from ``near_duplicate_groups``, preserving all columns.

    If several rows share a kept ``doc_id``, one with the lexicographically greatest text is
    retained. All rows with a null ``doc_id`` are retained.
    """
    groups = near_duplicate_groups(docs, rule).filter("doc_id IS NOT NULL")
    doc_status = groups.groupBy("doc_id").agg(
        F.every("kept").alias("kept"), F.count("*").alias("n")
    )
    affected = materialize(doc_status.filter("NOT kept OR n > 1"), "affected")
    packed = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    candidates, unaffected = split_by_bloom_filter(
        packed.filter("doc_id IS NOT NULL"), affected, "doc_id"
    )
    deduplicated = (
        candidates.groupBy("doc_id")
        .agg(F.max_by("row", F.struct("row.text")).alias("row"))
        .join(affected.filter("NOT kept"), "doc_id", "left_anti")
    )
    return (
        unaffected.union(deduplicated)
        .union(packed.filter("doc_id IS NULL"))
        .select("row.*")
    )
