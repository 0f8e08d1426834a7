"""Synonym table maintenance: label frequencies, field mappings and fuzzy-match suggestions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import teaching
from aulario.extract.facts import current_pages, fact
from aulario.fields import SYNONYMS
from aulario.functions.arrays import constant_array
from aulario.functions.labels import canonical, map_label_to_field
from aulario.functions.sections import labelled_values
from aulario.operators.project import with_columns_evaluated_once
from aulario.sources.tables import read_captures, read_table


def label_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw label with its canonical form and occurrence count."""
    section_labels = F.transform(
        "sections",
        lambda section: F.coalesce(
            section["entries"]["label"], F.array(section["header"])
        ),
    )
    label_counts = (
        read_table(spark, data_dir, "section_sets")
        .select(F.explode(F.flatten(section_labels)).alias("label"))
        .filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.count("*").alias("n_uses"))
    )
    canonicalized = with_columns_evaluated_once(
        label_counts, canonical=canonical(F.col("label"))
    )
    return canonicalized.select("label", "canonical", "n_uses")


def synonym_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field that each raw label maps to, or null if it is unmapped."""
    field = map_label_to_field(F.col("canonical")).alias("field")
    return label_canonical(spark, data_dir).select("label", "canonical", field)


def synonym_suggestions(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find likely typos and variants: unmapped labels a few edits away from a known synonym."""

    def score_synonym(synonym: Column) -> Column:
        distance = F.levenshtein("canonical", synonym, max_distance)
        return F.struct(distance.alias("distance"), synonym.alias("known_form"))

    close_matches = F.filter(
        F.transform(constant_array(SYNONYMS), score_synonym),
        lambda m: m["distance"] >= 0,
    )
    unmapped_counts = (
        label_canonical(spark, data_dir)
        .filter(
            (F.col("canonical") != "") & map_label_to_field(F.col("canonical")).isNull()
        )
        .groupBy("canonical")
        .agg(F.sum("n_uses").alias("n_uses"))
    )
    field = map_label_to_field(F.col("nearest.known_form")).alias("field")
    return (
        with_columns_evaluated_once(unmapped_counts, nearest=F.array_min(close_matches))
        .filter("nearest IS NOT NULL")
        .select("canonical", "nearest.known_form", field, "nearest.distance", "n_uses")
    )


@fact("insegnamento-accordion")
def unmapped() -> Column:
    """Return a teaching page's labels that map to no field, with the length of their values."""

    def summarize_pair(pair: Column) -> Column:
        return F.struct(
            canonical(pair["label"]).alias("canonical"),
            pair["label"].alias("label"),
            F.length(pair["val"]).alias("chars"),
        )

    summaries = F.transform(labelled_values(teaching.sections.column()), summarize_pair)
    return F.filter(
        summaries, lambda summary: map_label_to_field(summary["canonical"]).isNull()
    )


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmapped labels on current teaching pages and how much text is dropped with them."""
    return (
        current_pages(read_captures(spark, data_dir), unmapped)
        .select("page_id", "host", F.inline("unmapped"))
        .groupBy("canonical")
        .agg(
            F.count("*").alias("n_uses"),
            F.count_distinct("page_id").alias("n_pages"),
            F.count_distinct("host").alias("n_hosts"),
            F.sum("chars").alias("lost_chars"),
            F.min("label").alias("example"),
        )
    )
