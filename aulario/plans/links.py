"""Link graph analysis: crawl depth and the frontier of URLs not yet captured."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import document, navigation
from aulario.extract.facts import fact, build_page_index
from aulario.functions.urls import address
from aulario.operators.graph import breadth_first_search
from aulario.plans.walk import join_linked_pages, walk_years
from aulario.sources.folders import materialize
from aulario.sources.tables import read_captures, read_crawl, read_table


@fact()
def addresses() -> Column:
    """Return the URLs that a page links to, including duplicates."""
    return F.transform(document.link_urls.column(), address)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linked HTTP(S) URLs with no current page: broken links and recrawl candidates."""
    pages = build_page_index(read_captures(spark, data_dir), addresses)

    def explode_links(targets: Column, n_links: int, n_pages: int) -> DataFrame:
        counts = F.lit(n_links).alias("n_links"), F.lit(n_pages).alias("n_pages")
        return pages.select(F.explode(targets).alias("address"), "host", "url", *counts)

    # Deduplicating targets within each row makes n_pages a plain sum, so hot keys such as footer
    # links are partially aggregated before the shuffle.
    sums = F.sum("n_links").alias("n_links"), F.sum("n_pages").alias("n_pages")
    link_counts = (
        explode_links(F.col("addresses"), 1, 0)
        .union(explode_links(F.array_distinct("addresses"), 0, 1))
        .filter(
            F.col("address").startswith("http://")
            | F.col("address").startswith("https://")
        )
        .groupBy("address", "host")
        .agg(*sums, F.min("url").alias("url"))
        .groupBy("address")
        .agg(*sums, F.count("*").alias("n_hosts"), F.min("url").alias("first_referrer"))
    )
    attempted_urls = read_table(spark, data_dir, "catalog_pages").select(
        F.col("url").alias("address")
    )
    return (
        link_counts.join(
            pages.select(F.col("url").alias("address")), "address", "left_anti"
        )
        .join(
            attempted_urls.distinct().withColumn("was_tried", F.lit(True)),
            "address",
            "left",
        )
        .fillna({"was_tried": False})
    )


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current page's link depth from a catalogue's seed URLs, null if unreachable."""
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(captures, addresses, navigation.years)
    nodes = pages.select("url", F.col("page_id").alias("node"))
    seed_urls = sites.select("home_url").union(
        walk_years(sites, pages).select("view_url")
    )
    links = pages.select(
        "page_id", F.explode(F.array_distinct("addresses")).alias("target")
    )
    edges = join_linked_pages(
        links, "target", nodes, "inner", spread_by=["page_id"]
    ).select(F.col("page_id").alias("src"), F.col("node").alias("dst"))
    depths = breadth_first_search(
        join_linked_pages(seed_urls, "home_url", nodes, "inner"),
        materialize(edges, "links"),
    )
    return nodes.join(depths, "node", "left").select("url", "depth")
