"""Compare a recrawl with the original crawl to distinguish redesigns from failed captures.

In both cases the selectors match nothing, but a failed capture needs a refetch while a redesign
needs new selectors. The page text distinguishes them: a redesigned page has the same texts in
different elements, whereas a truncated or partially loaded page is only missing some of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import document
from aulario.extract.facts import current_pages, fact, build_page_index
from aulario.operators.joins import apply_bloom_filter
from aulario.plans.templates import read_as
from aulario.sources.folders import materialize
from aulario.sources.tables import read_captures


@fact()
def unread_places() -> Column:
    """Return ``text_places`` for unreadable pages; null for readable ones, which do not need it."""
    return F.when(read_as.column().isNull(), document.text_places.column())


class Recrawl:
    """Compares the current pages of ``recaptures`` with their earlier versions in ``captures``.

    Each capture is parsed at most once. Earlier captures are parsed only if their page is now
    unreadable, apart from Bloom filter false positives.
    """

    def __init__(self, captures: DataFrame, recaptures: DataFrame) -> None:
        self._later = build_page_index(recaptures, read_as, unread_places)
        unreadable_urls = self._later.filter("read_as IS NULL").select("url")
        earlier_pages = current_pages(
            apply_bloom_filter(captures, unreadable_urls, "url"),
            read_as,
            document.text_places,
        )
        earlier_facts = earlier_pages.select(
            "url", F.col("read_as").alias("was_read_as"), "text_places"
        )
        self._earlier = materialize(
            earlier_facts.join(unreadable_urls, "url", "left_semi"), "earlier-pages"
        )
        self._kept = materialize(self._kept_texts(), "kept-texts")

    def _kept_texts(self) -> DataFrame:
        """Count the texts found in both captures, by page and ``old`` and ``new`` selector.

        Texts that appear under multiple selectors in one capture are ambiguous and are excluded.
        """
        old_texts = self._earlier.select(
            "url", F.inline("text_places").alias("text", "old")
        )
        new_texts = self._later.select(
            "url", F.inline("unread_places").alias("text", "new")
        )
        unique_selectors = (
            F.when(F.min(side) == F.max(side), F.min(side)) for side in ("old", "new")
        )
        all_texts = old_texts.unionByName(new_texts, allowMissingColumns=True)
        matched_texts = (
            all_texts.groupBy("url", "text")
            .agg(*unique_selectors)
            .toDF("url", "text", "old", "new")
            .dropna()
        )
        return matched_texts.groupBy("url", "old", "new").agg(
            F.count("*").alias("n_texts")
        )

    def outcomes(self) -> DataFrame:
        """Return one row per recrawled URL that has HTML, with its ``outcome``.

        The outcome is ``readable`` if the page can be parsed, or ``never_read`` if neither crawl
        has a readable version. Otherwise it is ``redesigned`` if at least half of the retained
        texts (``n_kept``) moved to another selector (``n_moved``), and ``damaged`` if not.
        ``kind`` is the current page type, falling back to the previous one.
        """
        moved_count = F.when(F.col("old") != F.col("new"), F.col("n_texts")).otherwise(
            0
        )
        counts = self._kept.groupBy("url").agg(
            F.sum("n_texts").alias("n_kept"), F.sum(moved_count).alias("n_moved")
        )
        outcome = (
            F.when(F.isnotnull("read_as"), "readable")
            .when(F.isnull("was_read_as"), "never_read")
            .when(2 * F.col("n_moved") >= F.col("n_kept"), "redesigned")
            .otherwise("damaged")
        )
        kind = F.coalesce("read_as", "was_read_as").alias("kind")
        return (
            self._later.join(self._earlier.select("url", "was_read_as"), "url", "left")
            .join(counts, "url", "left")
            .select("url", "host", kind, outcome.alias("outcome"), "n_kept", "n_moved")
        )

    def selector_hints(self) -> DataFrame:
        """Return the most frequent replacement selector per page ``kind`` and ``old_selector``.

        ``n_texts`` counts the texts that moved to ``new_selector``, and ``share`` is their fraction
        of the old selector's matched texts. Ties are broken by selector name. Selectors whose best
        match is themselves are omitted.
        """
        redesigned = (
            self.outcomes().filter("outcome = 'redesigned'").select("url", "kind")
        )
        selector_pairs = self._kept.join(redesigned, "url").groupBy(
            "kind", "old", "new"
        )
        best_match = F.min(F.struct((-F.col("n")).alias("rarity"), "new", "n")).alias(
            "best"
        )
        return (
            selector_pairs.agg(F.sum("n_texts").alias("n"))
            .groupBy("kind", "old")
            .agg(best_match, F.sum("n").alias("n_found"))
            .filter("best.new != old")
            .selectExpr(
                "kind",
                "old AS old_selector",
                "best.new AS new_selector",
                "best.n AS n_texts",
                "best.n / n_found AS share",
            )
        )


def _load_recrawl(spark: SparkSession, data_dir: str) -> Recrawl:
    return Recrawl(
        read_captures(spark, data_dir), read_captures(spark, data_dir, "recrawl_pages")
    )


def recrawl_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recrawled page as readable, never read, redesigned or needing a refetch."""
    return _load_recrawl(spark, data_dir).outcomes()


def redesign_selector_hints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a replacement for each selector broken by a redesign."""
    return _load_recrawl(spark, data_dir).selector_hints()
