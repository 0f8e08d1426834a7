"""Audit replicas of WARC files with Merkle trees.

Each record's stored bytes are hashed in the task that reads them, so only hashes are shuffled. A
*node* hashes the records of one offset range in order, a node on the next level hashes a range of
those nodes, and so on up to one root per file. Replicas are compared from the roots down, visiting
only the children of mismatched nodes, so the audit cost scales with the amount of corruption.

Range boundaries are content-defined rather than at fixed offsets: a range starts at a record whose
node id is divisible by a power of the fan-out, and takes that id. A deleted or inserted byte
therefore affects only the range that contains it.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.llm.warc import scan_warc
from aulario.operators.joins import broadcast_join_if_small
from aulario.sources.folders import materialize

FAN_OUT = 32
_NODE_ID_BITS = 64
LEAF_SCHEMA = (
    "offset bigint, length bigint, digest binary, node bigint, ranges array<bigint>"
)
_RECORD_ID_PATTERN = re.compile(
    rb"(?:[^\r]++\r\n)+?WARC-Record-ID:[ \t]*([^\r]*)", re.IGNORECASE
)


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees of all replicas, as tables of ``replica``, ``file``, ``node`` and ``digest``.

    ``levels`` are ordered from leaves to roots. Each row also has the ``offset`` and ``length`` of
    its range, and its ancestor node ids in ``above``.
    """

    levels: Sequence[DataFrame]

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``replica`` and ``file``."""
        return self.levels[-1].select("replica", "file", "digest")


def _build_leaves(segments: Iterator[tuple]) -> Iterator[tuple]:
    """Derive node ids from each record's id (or else digest) and occurrence number in the file."""
    occurrences: Counter[bytes] = Counter()
    for offset, length, digest, record in segments:
        node = None
        if record is not None:
            record_key = (
                match[1] if (match := _RECORD_ID_PATTERN.match(record)) else digest
            )
            occurrences[record_key] += 1
            key_hash = hashlib.sha256(
                b"%d %b" % (occurrences[record_key], record_key)
            ).digest()
            node = int.from_bytes(key_hash[: _NODE_ID_BITS // 8], signed=True)
        yield offset, length, digest, node


def assign_ranges(leaves: Iterable[tuple], fan_out: int = FAN_OUT) -> Iterator[tuple]:
    """Append ``ranges``, narrowest first, to a file's leaves, which must be sorted by offset."""
    ranges: list[int] = []
    for *leaf, node in leaves:
        n_new_ranges = 0
        while (
            node is not None
            and n_new_ranges < _NODE_ID_BITS
            and node % fan_out ** (n_new_ranges + 1) == 0
        ):
            n_new_ranges += 1
        ranges = [node] * n_new_ranges + ranges[n_new_ranges:]
        yield *leaf, node, ranges


def build_trees(leaves: DataFrame, fan_out: int = FAN_OUT) -> MerkleTrees:
    """Build Merkle trees from rows of ``replica``, ``file`` and the ``LEAF_SCHEMA`` columns.

    A null ``node`` marks an unreadable segment, and a null file name is treated as empty. Rows with
    a null replica or digest, or a null or negative offset, are dropped. Identical rows count once,
    while distinct records with the same node id all count. Other columns are ignored.
    """
    if fan_out < 2:
        raise ValueError("a node needs two children")
    file_key = ["replica", "file"]
    leaf_cols = ["offset", "length", "digest", "node"]
    valid_leaves = leaves.filter(
        "replica IS NOT NULL AND digest IS NOT NULL AND offset >= 0"
    )
    valid_leaves = materialize(
        valid_leaves.select(*file_key, *leaf_cols, "ranges").fillna({"file": ""}),
        "merkle",
    )
    max_leaves = (
        valid_leaves.groupBy(*file_key).count().agg(F.max("count")).first()[0] or 0
    )
    height = sum(fan_out**level < max_leaves for level in range(1, _NODE_ID_BITS))
    # -1 is never a multiple of the fan-out, so it is a safe id for a file's first range.
    range_ids = (
        F.coalesce(F.get("ranges", level), F.lit(-1)) for level in range(height)
    )
    ancestors = F.array(*range_ids, F.lit(-1).cast("long"))
    levels = [valid_leaves.select(*file_key, *leaf_cols, ancestors.alias("above"))]
    children = F.sort_array(
        F.collect_set(F.struct("offset", F.hex("digest").alias("hex")))
    )
    for _ in range(height + 1):
        parents = (
            levels[-1]
            .groupBy(*file_key, "above")
            .agg(
                F.min("offset").alias("offset"),
                (F.max(F.col("offset") + F.col("length")) - F.min("offset")).alias(
                    "length"
                ),
                F.unhex(F.sha2(F.unhex(F.array_join(children["hex"], "")), 256)).alias(
                    "digest"
                ),
            )
        )
        parent_cols = {"node": F.col("above")[0], "above": F.slice("above", 2, height)}
        levels.append(materialize(parents.withColumns(parent_cols), "merkle"))
    return MerkleTrees(levels)


def _disagreements(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return the nodes, as ``parent``, that are missing from a replica or whose digests differ."""
    differs = (F.count("*") != n_replicas) | (F.min("digest") != F.max("digest"))
    compared = nodes.groupBy("file", F.col("node").alias("parent")).agg(
        differs.alias("differs")
    )
    return compared.filter("differs").drop("differs")


def _compare_replicas(nodes: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare replicas by majority vote on each node. Lacking the node also counts as a vote."""
    hashes = F.array_join(F.sort_array(F.collect_set(F.lower(F.hex("digest")))), ",")
    content = F.struct(hashes.alias("sha256"), F.max("length").alias("length"))
    partitioned = nodes.repartition(
        "file", "node"
    )  # Shuffle once, before hex-encoding digests
    replica_nodes = partitioned.groupBy("file", "node", "replica").agg(
        F.struct(content.alias("what"), F.min("offset").alias("offset")).alias("own")
    )
    votes = F.array(*(F.col("held")[replica]["what"] for replica in replicas))

    def has_majority(candidate: Column) -> Column:
        return 2 * F.size(
            F.filter(votes, lambda vote: vote.eqNullSafe(candidate))
        ) > len(replicas)

    replica_entry = F.col("held")[F.col("replica")]
    actual = replica_entry["what"]
    expected = F.get("winners", 0)
    finding = (
        F.when(F.size("winners") == 0, "disputed")
        .when(actual.eqNullSafe(expected), None)
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("altered")
    )
    vote_cols = {
        "winners": F.filter(votes, has_majority),
        "replica": F.explode(F.lit(list(replicas))),
    }
    return (
        replica_nodes.groupBy("file", "node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("replica", "own"))).alias("held")
        )
        .withColumns(vote_cols)
        .select(
            "replica",
            "file",
            F.coalesce(
                replica_entry["offset"], F.array_min(F.map_values("held")["offset"])
            ).alias("offset"),
            finding.alias("finding"),
            actual["length"].alias("length"),
            expected["length"].alias("expected_length"),
            actual["sha256"].alias("sha256"),
            expected["sha256"].alias("expected_sha256"),
        )
        .filter("finding IS NOT NULL")
    )


def audit(trees: MerkleTrees, replicas: Sequence[str]) -> DataFrame:
    """Return one row per ``replica``, ``file`` and ``offset`` that differs from the majority.

    For a record, ``finding`` is ``altered``, ``missing`` or ``extra``. A missing record is reported
    at its minimum offset in the other replicas. If there is no majority, as when two replicas
    disagree, every replica is ``disputed``. A segment that is not a complete record is
    ``unreadable``, even if all replicas contain it. Records that were only shifted by such
    corruption are not reported, and a file that differs only in record order is ``reordered``.

    ``length`` and ``sha256`` are the actual values, and ``expected_length`` and ``expected_sha256``
    are the majority's. A replica with no rows is reported as missing every record. The result is
    empty if all replicas are intact or all are empty.
    """
    replicas = sorted(set(replicas))
    if len(replicas) < 2:
        raise ValueError("an audit needs two replicas or more")
    *levels, roots = (
        level.filter(F.col("replica").isin(replicas)) for level in trees.levels
    )
    candidates = roots
    for level in reversed(levels):
        mismatched = _disagreements(candidates, len(replicas))
        children = level.withColumn("parent", F.col("above")[0])
        candidates = broadcast_join_if_small(
            children, mismatched, ["file", "parent"], ["node"]
        )
    segment_cols = "replica", "file", "offset", "length", "lower(hex(digest)) AS sha256"
    unreadable = (
        levels[0]
        .filter("node IS NULL")
        .selectExpr(*segment_cols, "'unreadable' AS finding")
    )
    record_findings = _compare_replicas(candidates.filter("node IS NOT NULL"), replicas)
    findings = materialize(
        record_findings.unionByName(unreadable, allowMissingColumns=True), "findings"
    )
    file_findings = _compare_replicas(roots, replicas).join(
        findings.select("file"), "file", "left_anti"
    )
    return findings.unionByName(file_findings.withColumn("finding", F.lit("reordered")))


def audit_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Run ``audit`` on folders of WARC files, given as a mapping of replica name to path."""

    def to_leaves(segments: Iterator[tuple]) -> Iterator[tuple]:
        return assign_ranges(_build_leaves(segments))

    replica_dfs = (
        scan_warc(spark, path, to_leaves, LEAF_SCHEMA).withColumn(
            "replica", F.lit(name)
        )
        for name, path in folders.items()
    )
    return audit(build_trees(reduce(DataFrame.union, replica_dfs)), list(folders))
