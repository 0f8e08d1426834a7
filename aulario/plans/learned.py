"""Text classifiers trained on the catalogue's own texts and evaluated on a holdout set."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from aulario.functions.labels import canonical, map_label_to_field
from aulario.functions.text import is_filled, strip
from aulario.operators.classify import classify
from aulario.operators.dedupe import latest
from aulario.plans.exports import WRITE_ORDER, read_teaching_lines
from aulario.sources.folders import materialize
from aulario.sources.tables import read_table

log = logging.getLogger(__name__)

# Hold out one in every N labelled examples from training to evaluate the model.
HOLD_OUT_EVERY = 5


def evaluate(train_df: DataFrame, predictions: DataFrame) -> Row:
    """Compute ``accuracy`` on the labelled predictions, along with a majority-class baseline."""
    majority_label = (
        train_df.groupBy("label").count().agg(F.max_by("label", "count")).scalar()
    )
    scores = predictions.filter("label IS NOT NULL").select(
        (F.col("label") == F.col("predicted")).cast("int").alias("model"),
        (F.col("label") == majority_label).cast("int").alias("guess"),
    )
    return scores.agg(
        F.count("*").alias("n_tested"),
        F.avg("model").alias("accuracy"),
        F.avg("guess").alias("baseline"),
    ).first()


def _predict_labels(
    target_name: str, texts: DataFrame, key: Sequence[str], split_id: Column
) -> DataFrame:
    """Train a classifier and predict ``label`` for the unlabelled and held-out texts."""
    is_training = F.col("label").isNotNull() & (split_id % HOLD_OUT_EVERY != 0)
    texts = materialize(
        texts.select(*key, "text", "label", is_training.alias("trains")), "examples"
    )
    train_df = texts.filter("trains")
    unseen_df = texts.filter("NOT trains")
    classified = unseen_df.select(*key, "label").join(
        classify(train_df, unseen_df, key), list(key)
    )
    predictions = materialize(classified, "predictions")
    log.info("%s: %s", target_name, evaluate(train_df, predictions).asDict())
    return predictions.toDF(
        *key, f"known_{target_name}", f"predicted_{target_name}", "confidence"
    )


def learned_section_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the field of free-text sections, using only the body text as input."""
    texts = (
        read_table(spark, data_dir, "section_sets")
        .select("set_id", F.posexplode("sections").alias("section_pos", "section"))
        .filter(F.col("section.entries").isNull() & is_filled(F.col("section.body")))
        .withColumn("text", F.col("section.body"))
        .withColumn("label", map_label_to_field(canonical(F.col("section.header"))))
    )
    return _predict_labels("field", texts, ["set_id", "section_pos"], F.col("set_id"))


def learned_sector_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the subject sector of teachings from their contents."""
    sector = F.nullif(strip(F.col("settore_scientifico_disciplinare")), F.lit(""))
    lines = (
        read_teaching_lines(spark, data_dir)
        .filter("error IS NULL")
        .select(
            "source_url",
            *WRITE_ORDER,
            F.col("contenuti").alias("text"),
            sector.alias("label"),
        )
    )
    texts = latest(lines, ["source_url"], WRITE_ORDER).filter(is_filled(F.col("text")))
    return _predict_labels("sector", texts, ["source_url"], F.col("row_id"))
