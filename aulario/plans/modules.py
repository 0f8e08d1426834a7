"""Teachings that are split into modules, and audits of the data lost when expanding them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import navigation, teaching
from aulario.extract.facts import current_pages, build_page_index
from aulario.functions.urls import address
from aulario.operators.graph import breadth_first_search
from aulario.plans.walk import CARD_FACTS, join_linked_pages, explode_cards
from aulario.sources.folders import materialize
from aulario.sources.tables import read_captures


def _explode_distinct_modules(pages: DataFrame) -> DataFrame:
    module_urls = F.array_distinct(F.transform("modules.urls", address))
    return pages.withColumn("module", F.explode(module_urls))


def module_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teachings that are split into modules, with their module URLs."""
    return (
        current_pages(read_captures(spark, data_dir), navigation.modules)
        .filter("modules IS NOT NULL")
        .select("url", "page_id", F.col("modules.urls").alias("module_urls"))
    )


def gate_missed_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards of split teachings that fail the credit filter, with missed module counts."""
    pages = build_page_index(
        read_captures(spark, data_dir), *CARD_FACTS, teaching.is_usable
    )
    modules = pages.select("url", F.explode("modules.urls").alias("module"))
    usable_pages = pages.filter("is_usable").select("url", "is_usable")
    module_counts = (
        join_linked_pages(modules, "module", usable_pages, spread_by=["url"])
        .groupBy("url")
        .agg(F.count("*").alias("n_modules"), F.count("is_usable").alias("n_usable"))
    )
    cards = (
        explode_cards(pages).filter("NOT gated").withColumnRenamed("url", "list_url")
    )
    return join_linked_pages(
        cards, "card_url", module_counts, "inner", spread_by=["list_url"]
    ).drop("gated")


def module_credit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that module credits sum to the teaching's credits; null if any value is unknown."""
    pages = build_page_index(
        read_captures(spark, data_dir), navigation.modules, teaching.cfu
    )
    modules = _explode_distinct_modules(pages).select(
        "url", F.col("cfu").alias("own_cfu"), "module"
    )
    all_known = F.col("n_known") == F.col("n_modules")
    return (
        join_linked_pages(
            modules, "module", pages.select("url", "cfu"), spread_by=["url"]
        )
        .groupBy("url", "own_cfu")
        .agg(
            F.count("*").alias("n_modules"),
            F.count("cfu").alias("n_known"),
            F.sum("cfu").alias("module_cfu"),
        )
        .withColumn(
            "adds_up", F.when(all_known, F.col("own_cfu") == F.col("module_cfu"))
        )
    )


def module_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaf modules of each split teaching, at any depth.

    The search runs bottom-up from the leaves, so every row it stores is part of the result.
    """
    pages = build_page_index(read_captures(spark, data_dir), navigation.modules)
    split_flags = pages.select("url", F.col("modules").isNotNull().alias("is_split"))
    module_edges = _explode_distinct_modules(pages).selectExpr(
        "module AS src", "url AS dst"
    )
    parent_edges = materialize(
        join_linked_pages(module_edges, "src", split_flags, spread_by=["dst"]),
        "modules",
    )
    leaf_parents = parent_edges.filter("is_split IS NOT TRUE").selectExpr(
        "src AS leaf_url", "is_split IS NOT NULL AS captured", "dst AS node"
    )
    ancestors = breadth_first_search(
        leaf_parents, parent_edges.filter("is_split"), ["leaf_url", "captured"]
    )
    return ancestors.selectExpr(
        "node AS root_url", "leaf_url", "depth + 1 AS depth", "captured"
    )
