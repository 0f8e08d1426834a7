"""Naive Bayes text classification implemented with aggregations and joins.

The model is a DataFrame, so neither the vocabulary nor the label set has to fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aulario.operators.joins import broadcast_join_if_small, salted_join
from aulario.sources.folders import materialize

# Z-score threshold: a word is a feature for a label if they co-occur this many standard deviations
# more often than expected by chance.
MIN_DEVIATIONS = 3.0
# Sum evidence in fixed point (integer millionths) so summation order cannot change a prediction.
_FIXED_POINT_SCALE = 1_000_000


def _words() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _train(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each label's example count (``size``) and the ``evidence`` of its significant words.

    Evidence is the log ratio of a word's likelihood under a label to its likelihood in the whole
    corpus, with the label's frequency smoothed halfway towards the corpus frequency. All other
    words are treated as neutral, which removes most noise and keeps the model and its join small.
    """
    # Append an empty-string sentinel to every example to count the examples in the same pass.
    occurrences = train_df.select(
        "label", F.explode(F.array_append(_words(), "")).alias("word")
    )
    counts = materialize(
        occurrences.groupBy("word", "label").agg(F.count("*").alias("n")), "word-counts"
    )
    is_word = F.col("word") != ""
    label_stats = counts.groupBy("label").agg(
        F.sum(F.when(~is_word, F.col("n"))).alias("size"),
        F.sum(F.when(is_word, F.col("n"))).alias("of_label"),
    )
    word_counts = counts.filter(is_word)
    label_share = F.col("of_label") / word_counts.agg(F.sum("n")).scalar()
    expected = F.col("of_word") * F.col("share")
    z_score = (F.col("n") - expected) / F.sqrt(expected * (1 - F.col("share")) + 0.25)
    evidence = F.round(
        F.log((1 + F.col("n") / expected) / 2) * _FIXED_POINT_SCALE
    ).cast("long")
    model = (
        salted_join(
            word_counts,
            label_stats.withColumn("share", label_share),
            ["label"],
            ["word"],
            "inner",
        )
        .join(word_counts.groupBy("word").agg(F.sum("n").alias("of_word")), "word")
        .filter(z_score > MIN_DEVIATIONS)
        .select("word", "label", "size", evidence.alias("evidence"))
    )
    return label_stats, model


def classify(
    train_df: DataFrame, unlabeled_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Train on ``text`` and ``label`` in ``train_df``, and classify the ``text`` of ``unlabeled_df``.

    Returns the ``key`` of each unlabeled row, the ``predicted`` label and its posterior probability
    as ``confidence``. An empty training set produces no rows.
    """
    label_stats, model = _train(train_df)
    majority_class, n_examples = label_stats.agg(
        F.max(F.struct("size", "label")), F.sum("size")
    ).first()
    if majority_class is None:
        placeholder_columns = {"predicted": F.lit(""), "confidence": F.lit(0.0)}
        return (
            unlabeled_df.select(*key)
            .withColumns(placeholder_columns)
            .filter(F.lit(False))
        )

    # A label with no evidence in a text is scored by its prior alone, so among those only the
    # majority class can win. Add it as a candidate for every text; the other labels are needed only
    # in the denominator.
    default_candidate = {
        "label": F.lit(majority_class.label),
        "size": F.lit(majority_class.size),
        "evidence": F.lit(0),
    }
    words = unlabeled_df.select(*key, F.explode(_words()).alias("word"))
    scores = (
        broadcast_join_if_small(words, model, ["word"], key)
        .drop("word")
        .unionByName(unlabeled_df.select(*key).withColumns(default_candidate))
        .groupBy(*key, "label", "size")
        .agg((F.log("size") + F.sum("evidence") / _FIXED_POINT_SCALE).alias("score"))
        .withColumn(
            "best", F.max(F.struct("score", "label")).over(Window.partitionBy(*key))
        )
    )
    candidate_odds = (
        F.sum(F.round(F.exp(F.col("score") - F.col("best.score")) * _FIXED_POINT_SCALE))
        / _FIXED_POINT_SCALE
    )
    remaining_odds = (n_examples - F.sum("size")) * F.exp(-F.col("best.score"))
    return (
        scores.groupBy(*key, "best")
        .agg((1 / (candidate_odds + remaining_odds)).alias("confidence"))
        .select(*key, F.col("best.label").alias("predicted"), "confidence")
    )
