"""Cluster captures by HTML structure to discover page types and redesigns."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import course, document, legacy, navigation, teaching
from aulario.extract.facts import extract_capture_facts, fact
from aulario.operators.graph import connected_components
from aulario.operators.joins import (
    broadcast_join_if_small,
    disable_broadcast,
    salted_join,
)
from aulario.operators.ordered import running_sum, with_running_aggregates
from aulario.sources.folders import materialize, materialize_and_count
from aulario.sources.tables import read_captures

MIN_SIMILARITY = 0.5
# Features on more than this share of pages are boilerplate and do not distinguish page types.
BOILERPLATE_SHARE = 0.9
# With 16 bands of two MinHashes, structures with Jaccard similarity 0.5 collide 99% of the time.
_LSH_BANDS = 16


@fact()
def read_as() -> Column:
    """Return the first page type whose selectors match the page, or null if none do."""

    def is_non_empty(links: Column) -> Column:
        return F.array_size(links) > 0

    return (
        F.when(teaching.is_usable.column(), "teaching")
        .when(is_non_empty(navigation.years.column()), "home")
        .when(navigation.department_name.column().isNotNull(), "department")
        .when(course.course_page.column()["list_url"].isNotNull(), "course")
        .when(is_non_empty(navigation.cards.column()), "card_list")
        .when(is_non_empty(navigation.listed_urls.column()), "plain_list")
        .when(legacy.legacy_status.column() == "ok", "legacy_teaching")
    )


def _buckets(features_col: str) -> Column:
    def min_hash(band: Column, row: int) -> Column:
        return F.array_min(
            F.transform(
                features_col, lambda feature: F.xxhash64(band, F.lit(row), feature)
            )
        )

    bands = F.sequence(F.lit(1), F.lit(_LSH_BANDS))
    return F.transform(
        bands, lambda band: F.xxhash64(band, min_hash(band, 0), min_hash(band, 1))
    )


def _get_distinct_structures(pages: DataFrame, n_pages: int) -> DataFrame:
    """Return distinct structures with their non-boilerplate features in ``steps``.

    Each has a ``node`` key that sorts the most frequent structure first.
    """
    boilerplate = (
        pages.select(F.explode("structure").alias("step"))
        .groupBy("step")
        .count()
        .filter(F.col("count") > BOILERPLATE_SHARE * n_pages)
        .agg(
            F.collect_list("step")
        )  # At most slightly larger than an average page's feature set
        .scalar()
    )
    node = F.struct((-F.count("*")).alias("rarity"), F.min("page_id").alias("page_id"))
    structures = pages.groupBy("shape").agg(
        node.alias("node"),
        F.first("structure").alias("steps"),
        F.count("read_as").alias("n_read"),
    )
    return materialize(
        structures.withColumn("steps", F.array_except("steps", boilerplate)), "shapes"
    )


def _build_parent_edges(structures: DataFrame) -> DataFrame:
    """Link each structure to a similar, more frequent one that shares an LSH bucket, if any.

    Each structure is first compared with the most frequent member of each of its buckets and linked
    to the most similar match. Unmatched structures are then compared with progressively larger
    batches of the next most frequent members, until all higher-ranked members have been checked.
    """
    node_buckets = structures.select(
        "node", F.explode(_buckets("steps")).alias("bucket")
    )
    ranked = with_running_aggregates(
        node_buckets, ["bucket"], ["node"], rank=running_sum(F.lit(1))
    )
    members = materialize(
        ranked.join(disable_broadcast(structures.select("node", "steps")), "node"),
        "buckets",
    )
    intersection_size = F.size(F.array_intersect("steps", "other.steps"))
    union_size = F.size(F.array_union("steps", "other.steps"))
    pending = members.filter("rank > 1")
    n_pending = None
    edges = []
    min_rank = 1
    max_rank = 1
    while n_pending != 0:
        other = F.struct("node", "steps").alias("other")
        candidates = members.filter(F.col("rank").between(min_rank, max_rank)).select(
            "bucket", other
        )
        best_matches = (
            salted_join(pending, candidates, ["bucket"], ["node"], "inner")
            .withColumn(
                "distance",
                F.when(union_size > 0, 1 - intersection_size / union_size).otherwise(
                    0.0
                ),
            )
            .filter(f"other.node < node AND distance <= {1 - MIN_SIMILARITY}")
            .groupBy("node")
            .agg(F.min(F.struct("distance", "other.node"))["node"].alias("dst"))
        )
        edges.append(materialize(best_matches, "uphill"))
        unmatched = pending.filter(F.col("rank") > max_rank).join(
            edges[-1], "node", "left_anti"
        )
        pending, n_pending = materialize_and_count(unmatched, "waiting")
        min_rank, max_rank = max_rank + 1, 16 * max_rank
    return reduce(DataFrame.union, edges).toDF("src", "dst")


def cluster_templates(pages: DataFrame) -> DataFrame:
    """Replace each page's ``structure`` with its cluster assignment.

    Identical structures are deduplicated first. Each is then linked to a similar, more frequent
    parent found with MinHash LSH, and each resulting tree is a cluster. A rare hybrid structure has
    only one parent, so it cannot merge two clusters. The number of clusters is not set in advance.

    ``cluster_id`` is the smallest ``page_id`` of the root structure, and ``landmarks`` holds that
    page's non-boilerplate features. ``fit_rate`` is the share of the cluster's pages with a
    non-null ``read_as``, which does not affect the clustering.
    """
    structure_hash = F.unhex(F.sha2(F.to_json("structure"), 256))
    pages, n_pages = materialize_and_count(
        pages.withColumn("shape", structure_hash), "structures"
    )
    structures = _get_distinct_structures(pages, n_pages)
    clustered = structures.join(
        connected_components(_build_parent_edges(structures)), "node", "left"
    ).withColumn("cluster_id", F.coalesce("root", "node")["page_id"])
    clustered = materialize(clustered, "climbed")
    cluster_size = -F.sum("node.rarity")
    clusters = clustered.groupBy("cluster_id").agg(
        cluster_size.alias("cluster_size"),
        (F.sum("n_read") / cluster_size).alias("fit_rate"),
        F.min_by("steps", "node").alias("landmarks"),
    )
    members = clustered.select("shape", "cluster_id")
    assignments = salted_join(members, clusters, ["cluster_id"], ["shape"])
    return broadcast_join_if_small(pages, assignments, ["shape"], ["page_id"]).drop(
        "structure", "shape"
    )


def page_template_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each capture to a cluster of structurally similar pages.

    A large cluster with a low ``fit_rate`` indicates a page type or redesign that no job can parse.
    """
    pages = extract_capture_facts(
        read_captures(spark, data_dir), document.structure, read_as
    )
    return cluster_templates(pages.select("page_id", "url", "read_as", "structure"))
