"""Mix a corpus to target shares with iterative proportional fitting, using only the DataFrame API.

Token counts are aggregated per *cell*: a combination of one value from each dimension, such as
source, language and topic. Cell weights are then raked one dimension at a time until every margin
meets its target. A weight is the sampling probability of the cell's documents. Sampling is without
replacement, so effective weights are capped at 1 and the other cells in a margin compensate for the
saturated ones.

Documents are never shuffled as long as the cell table is small enough to broadcast.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from aulario.operators.joins import broadcast_join_if_small, salted_join
from aulario.sources.folders import materialize, workspace

log = logging.getLogger(__name__)

# A margin is broadcast as two 64-bit numbers per value, which is a few megabytes at this limit.
MAX_BROADCAST_VALUES = 200_000
# Keeps the weights finite in a margin that cannot reach its target.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Margin:
    """The target distribution of tokens over the values of one column.

    ``shares`` maps values to relative weights, with None as the key for null; omitted values are
    not sampled. Without ``shares``, a value's share is proportional to its token count raised to
    ``smoothing``: 1 preserves the corpus distribution and 0 makes it uniform. Shares are normalized
    over the values present in the data.
    """

    column: str
    shares: Mapping[str | None, float] | None = None
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if self.shares is not None and not all(
            share >= 0 for share in self.shares.values()
        ):
            raise ValueError(f"the shares of {self.column} must not be negative")

    def share(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalized share of a value with the given token count."""
        if self.shares is None:
            return F.pow(tokens, self.smoothing)
        non_null_shares = {
            name: float(share)
            for name, share in self.shares.items()
            if name is not None
        }
        lookup = F.create_map(
            *(F.lit(item) for pair in non_null_shares.items() for item in pair)
        )
        configured_share = F.coalesce(
            lookup.cast("map<string,double>")[value], F.lit(0.0)
        )
        return F.when(value.isNull(), float(self.shares.get(None, 0))).otherwise(
            configured_share
        )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace as a cheap proxy for tokens; null counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a case-sensitive keyword match in the text, else ``default``."""
    topics = (
        F.when(reduce(or_, (F.contains(text, F.lit(word)) for word in words)), topic)
        for topic, words in keywords.items()
    )
    return F.coalesce(*topics, F.lit(default))


def _cell_key(margins: Sequence[Margin]) -> Column:
    return F.array(*(F.col(margin.column).cast("string") for margin in margins)).alias(
        "cell"
    )


class _Dimension:
    """One margin's columns in the cell table: a hashed join key and a per-value target."""

    def __init__(self, position: int, margin: Margin, n_values: int) -> None:
        self.margin = margin
        self.value = F.col("cell")[position]
        self.key = f"key{position}"
        self.target = f"target{position}"
        self.is_small = n_values <= MAX_BROADCAST_VALUES

    def _attach(self, cells: DataFrame, lookup: DataFrame) -> DataFrame:
        if self.is_small:
            return cells.join(F.broadcast(lookup), self.key)
        return salted_join(cells, lookup, [self.key], ["cell"], "inner")

    def with_target(
        self, cells: DataFrame, cell_counts: DataFrame, budget: float
    ) -> DataFrame:
        """Add the target token count for each cell's value, computed from ``cell_counts``."""
        share = self.margin.share(F.first(self.value), F.sum("tokens")).alias("share")
        shares = cell_counts.groupBy(self.key).agg(share)
        target_tokens = F.try_divide(
            F.col("share") * budget, shares.agg(F.sum("share")).scalar()
        )
        return self._attach(
            cells, shares.select(self.key, target_tokens.alias(self.target))
        )

    def raked(self, cells: DataFrame) -> DataFrame:
        """Scale each value's weights by the ratio of its target to its expected token count."""
        expected_tokens = F.sum(F.col("tokens") * F.least("weight", F.lit(1.0)))
        factor = F.coalesce(
            F.try_divide(F.first(self.target), expected_tokens), F.lit(0.0)
        )
        with_factor = self._attach(
            cells, cells.groupBy(self.key).agg(factor.alias("factor"))
        )
        weight = F.least(F.col("weight") * F.col("factor"), F.lit(_MAX_WEIGHT))
        return with_factor.withColumn("weight", weight).drop("factor")


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    tokens: str = "n_tokens",
    tolerance: float = 1e-3,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return ``cell``, ``tokens`` and ``probability`` for sampling ``fraction`` of all tokens.

    ``cell`` lists the values of ``margins`` as strings, with null treated as a regular value. Null
    and negative token counts are treated as zero, and cells without tokens are dropped. Duplicate
    rows are each counted. Raking converges when a sweep moves at most ``tolerance`` of the sample's
    tokens between cells. A value with fewer tokens than its target is sampled in full, leaving the
    sample under budget. If margins conflict, the last one takes precedence.

    ``settled`` is false if raking did not converge within ``max_sweeps``. ``targets`` holds the
    target token count for each of the cell's values; ``compute_residuals`` reports the deviations.
    """
    if not margins or not 0 < fraction <= 1:
        raise ValueError("at least one margin and a fraction in (0, 1] are needed")
    keys = {f"key{i}": F.xxhash64(F.col("cell")[i]) for i in range(len(margins))}
    token_sum = F.sum(F.greatest(tokens, F.lit(0))).alias("tokens")
    counts = docs.groupBy(_cell_key(margins)).agg(token_sum).filter("tokens > 0")
    with workspace(docs.sparkSession, "raking") as checkpoint:
        cell_counts = checkpoint(counts.withColumns(keys))
        total_tokens, *cardinalities = cell_counts.agg(
            F.sum("tokens"), *map(F.approx_count_distinct, keys)
        ).first()
        budget = fraction * (total_tokens or 0)
        dimensions = [
            _Dimension(i, margin, cardinalities[i]) for i, margin in enumerate(margins)
        ]
        initial_weight = F.lit(float(fraction))
        cells = cell_counts.withColumns(
            {"weight": initial_weight, "probability": initial_weight}
        )
        for dimension in dimensions:
            cells = dimension.with_target(cells, cell_counts, budget)
        cells = checkpoint(cells)
        probability = F.least("weight", F.lit(1.0))
        token_delta = F.sum(
            F.col("tokens") * F.abs(probability - F.col("probability"))
        ).alias("tokens")
        converged = False
        for _ in range(max_sweeps):
            for dimension in dimensions:
                cells = dimension.raked(cells)
            observation = Observation()
            cells = checkpoint(
                cells.observe(observation, token_delta).withColumn(
                    "probability", probability
                )
            )
            if converged := (observation.get["tokens"] or 0) <= tolerance * budget:
                break
        else:
            log.warning("the margins were still moving after %d sweeps", max_sweeps)
        # Round off floating-point noise from summation order so that reruns sample the same rows.
        rounded = F.round("probability", 9).alias("probability")
        targets = F.array(*(F.zeroifnull(dim.target) for dim in dimensions)).alias(
            "targets"
        )
        fit_columns = rounded, targets, F.lit(converged).alias("settled")
        return materialize(cells.select("cell", "tokens", *fit_columns), "cells")


def compute_residuals(cells: DataFrame, margins: Sequence[Margin]) -> DataFrame:
    """Compute the deviation from target for each ``margin`` and ``value`` of calibrated cells.

    Returns the available ``tokens``, the ``target``, the ``expected`` number of sampled tokens, the
    ``residual`` (expected minus target), and whether raking converged (``settled``).
    """
    margin_names = F.lit([margin.column for margin in margins]).alias("margin")
    margin_targets = F.arrays_zip(
        margin_names, F.col("cell").alias("value"), F.col("targets").alias("target")
    )
    expected = F.sum(F.col("tokens") * F.col("probability"))
    return (
        cells.select(F.inline(margin_targets), "tokens", "probability", "settled")
        .groupBy("margin", "value")
        .agg(
            F.sum("tokens").alias("tokens"),
            F.max("target").alias("target"),
            expected.alias("expected"),
            (expected - F.max("target")).alias("residual"),
            F.bool_and("settled").alias("settled"),
        )
    )


def draw_sample(
    docs: DataFrame, margins: Sequence[Margin], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Return ``docs`` with the ``probability`` of each row's cell and a ``sampled`` flag.

    Sampling uses a hash of ``doc_id`` and ``seed``, so retries produce the same sample. Rows with
    the same ID get the same random value, as do all rows with a null ID. Uncalibrated cells have
    probability 0. Existing ``probability`` and ``sampled`` columns are overwritten.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.to_json(_cell_key(margins)).alias("cell")
    )
    sampling_rates = cells.select(F.to_json("cell").alias("cell"), "probability")
    probability = F.coalesce("probability", F.lit(0.0))
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "row.doc_id"), F.lit(2**53)) / 2**53
    row_with_probability = F.col("row").withField("probability", probability)
    output_row = row_with_probability.withField("sampled", uniform_hash < probability)
    joined = broadcast_join_if_small(
        rows, sampling_rates, ["cell"], ["row.doc_id"], how="left"
    )
    return joined.select(output_row.alias("row")).select("row.*")
