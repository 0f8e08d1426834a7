"""Audit how term distributions differ between the sources of each language.

Each common term of a language gets a smoothed relative frequency (its *share*) per source and for
the language as a whole. Shares are fixed-point integers, so results are exact and independent of
summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.llm.terms import count_terms
from aulario.operators.joins import broadcast_join_if_small, disable_broadcast
from aulario.operators.ordered import running_sum, with_running_aggregates
from aulario.sources.folders import materialize

_GROUP_KEY = ["lang", "source"]
_DISTANCES_SCHEMA = "lang string, source string, item string, value bigint"


@dataclass(frozen=True)
class AuditConfig:
    """Settings for vocabulary selection and smoothing.

    A language's vocabulary is the V terms that occur in at least ``min_docs`` of its documents. A
    term that accounts for c of a source's N in-vocabulary occurrences has the share
    ``1 + floor(scale * (c + prior) / (N + prior * V))``. ``sources_per_tile`` and
    ``terms_per_block`` bound task memory and do not affect results.
    """

    min_docs: int = 30
    prior: int = 5
    scale: int = 10**9
    top_terms: int = 50
    sources_per_tile: int = 64
    terms_per_block: int = 1024

    def share(self, count_expr: str, total_expr: str) -> Column:
        """Compute the smoothed share from two SQL expressions and the ``n_terms`` column.

        Uses DECIMAL because the intermediate product can overflow 64 bits.
        """
        numerator = f"CAST({count_expr} + {self.prior} AS DECIMAL(19)) * {self.scale}"
        return F.expr(
            f"1 + {numerator} DIV greatest({total_expr} + {self.prior} * n_terms, 1)"
        )


def _count_common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """Count common terms per source and language. ``leads`` flags one row per term and language."""
    term_window = Window.partitionBy("term", "lang")
    window_cols = {
        "lang_docs": F.sum("n_docs").over(term_window),
        "lang_uses": F.sum("n_uses").over(term_window),
        "leads": F.col("source") == F.min("source").over(term_window),
    }
    counts = count_terms(docs).withColumns(window_cols)
    return counts.filter(F.col("lang_docs") >= min_docs).drop("n_docs", "lang_docs")


def _summarize_sources(
    docs: DataFrame, term_counts: DataFrame, config: AuditConfig
) -> DataFrame:
    """Return one row per language and source, with its totals, ``tile`` and ``slot`` in it."""
    source_keys = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in _GROUP_KEY)
    )
    combined = term_counts.select(*_GROUP_KEY, "n_uses", "leads").union(
        source_keys.selectExpr("*", "0L", "false")
    )
    totals = F.sum("n_uses").alias("total"), F.count_if("leads").alias("n_led")
    sources = materialize(combined.groupBy(*_GROUP_KEY).agg(*totals), "sources")
    lang_stats = sources.groupBy("lang").agg(
        F.sum("total").alias("lang_total"),
        F.sum("n_led").alias("n_terms"),
        F.expr(f"sum(n_led) DIV {config.terms_per_block} + 1 AS n_blocks"),
        F.expr(f"(count(*) - 1) DIV {config.sources_per_tile} AS last_tile"),
    )
    tiled_sources = with_running_aggregates(
        sources, ["lang"], ["source"], nth=running_sum(F.lit(1))
    ).selectExpr(
        *_GROUP_KEY,
        "total",
        f"(nth - 1) DIV {config.sources_per_tile} AS tile",
        f"int((nth - 1) % {config.sources_per_tile}) AS slot",
    )
    return materialize(
        broadcast_join_if_small(tiled_sources, lang_stats, ["lang"], ["source"]),
        "sources",
    )


def _build_strips(
    shares: DataFrame, sources: DataFrame, config: AuditConfig
) -> DataFrame:
    """Split the share matrix into one ``strip`` per ``tile`` of sources and ``block`` of terms.

    A strip is a sparse submatrix that stores only the terms a source uses. All other terms default
    to that source's zero-count share, ``floor``.
    """
    member = F.struct("slot", "source", config.share("0", "total").alias("floor"))
    tiles = (
        sources.groupBy("lang", "tile", "last_tile", "n_terms", "n_blocks")
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .withColumn("block", F.expr("explode(sequence(0L, n_blocks - 1))"))
    )
    block = F.pmod(F.xxhash64("term"), "n_blocks").alias("block")
    entries = shares.groupBy("lang", "tile", block).agg(
        F.collect_list(F.struct("slot", "term", "share")).alias("used")
    )
    strip = F.struct("members", F.coalesce("used", F.array()).alias("used"))
    return (
        tiles.join(disable_broadcast(entries), ["lang", "tile", "block"], "left")
        .withColumn("strip", strip)
        .drop("members", "used")
    )


def _partial_distances(
    left: pa.StructScalar, right: pa.StructScalar, n_terms: int
) -> np.ndarray:
    """Compute one block's contribution to the pairwise L1 distances between two strips' sources.

    The contribution is the sum over the block's terms of the absolute share difference minus the
    absolute ``floor`` difference, plus ``n_terms`` times the absolute ``floor`` difference.
    """
    entries = [strip["used"].values for strip in (left, right)]
    terms = pa.concat_arrays(
        [strip_entries.field("term") for strip_entries in entries]
    ).dictionary_encode()
    term_indices = np.split(terms.indices.to_numpy(), [len(entries[0])])
    floors = [
        strip["members"].values.field("floor").to_numpy() for strip in (left, right)
    ]
    matrices = [
        np.repeat(floor[:, None], len(terms.dictionary), axis=1) for floor in floors
    ]
    for matrix, strip_entries, columns in zip(matrices, entries, term_indices):
        matrix[strip_entries.field("slot").to_numpy(), columns] = strip_entries.field(
            "share"
        ).to_numpy()
    distances = np.array([np.abs(matrices[1] - row).sum(axis=1) for row in matrices[0]])
    return distances + (n_terms - len(terms.dictionary)) * np.abs(
        floors[0][:, None] - floors[1]
    )


def _compare_strips(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, n_terms, left, right in zip(*batch.columns):
            right = right if right.is_valid else left
            distances = _partial_distances(left, right, n_terms.as_py())
            rows, columns = np.indices(distances.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.repeat(lang, distances.size),
                    "source": left["members"].values.field("source").take(rows),
                    "item": right["members"].values.field("source").take(columns),
                    "value": distances.ravel(),
                }
            )


def _source_distances(
    shares: DataFrame, sources: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute the L1 distance between the term shares of each pair of sources in a language.

    The full distance matrix is computed tile by tile with small dense arrays, which avoids
    generating a row per source pair and term.
    """
    strips = materialize(_build_strips(shares, sources, config), "strips")
    left_strips = strips.selectExpr("*", "explode(sequence(tile, last_tile)) AS later")
    earlier_tiles_expr = "explode(sequence(0L, tile - 1)) AS tile"
    right_strips = strips.filter("tile > 0").selectExpr(
        "lang", "block", "tile AS later", "strip AS other", earlier_tiles_expr
    )
    upper_triangle = (
        left_strips.join(
            disable_broadcast(right_strips), ["lang", "block", "tile", "later"], "left"
        )
        .selectExpr("lang", "IF(block = 0, n_terms, 0) AS n_terms", "strip", "other")
        .mapInArrow(_compare_strips, _DISTANCES_SCHEMA)
        .filter("source < item")
        .groupBy(*_GROUP_KEY, "item")
        .agg(F.sum("value").alias("value"))
    )
    symmetric_pairs_expr = (
        "inline(array(struct(source, item), struct(item AS source, source AS item)))"
    )
    return upper_triangle.selectExpr("lang", symmetric_pairs_expr, "value")


def _rank_items(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *_GROUP_KEY, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Compute pairwise source distances per language and each source's most distinctive terms.

    Takes ``lang``, ``source`` and ``text``. Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``. Ranks start at 1 in descending order of value, with ties broken by the
    item's byte order.

    * In part ``pair``, the items are the other sources of the language. The value is the L1
      distance between the two sources' shares, or 0 if the language's vocabulary is empty.
    * In part ``term``, the items are the ``top_terms`` terms used by the source whose share most
      exceeds the language-wide share. The value is that excess.

    Nulls in all three input columns are treated as empty strings, and sources with no terms are
    still compared. Texts are not truncated and rows are not deduplicated. Other columns are
    ignored, and empty input gives an empty result.
    """
    term_counts = materialize(_count_common_terms(docs, config.min_docs), "terms")
    sources = _summarize_sources(docs, term_counts, config)
    shares = broadcast_join_if_small(term_counts, sources, _GROUP_KEY, ["term"])
    shares = shares.withColumn("share", config.share("n_uses", "total"))
    excess = F.col("share") - config.share("lang_uses", "lang_total")
    overrepresented = shares.withColumns(
        {"item": F.col("term"), "value": excess}
    ).filter("value > 0")
    top_terms = _rank_items(overrepresented, "term").filter(
        F.col("rank") <= config.top_terms
    )
    return _rank_items(_source_distances(shares, sources, config), "pair").union(
        top_terms
    )
