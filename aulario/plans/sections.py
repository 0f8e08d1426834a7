"""Flatten nested sections into the fixed fields and audit the data lost by flattening."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.fields import FIELDS, SYNONYMS, SYNONYMS_WITH_APOSTROPHES
from aulario.functions.arrays import constant_array, let
from aulario.functions.json_sections import sections_from_json
from aulario.functions.sections import (
    rank_field_candidates,
    credits_text,
    expand_field_columns,
    best_field_values,
    labelled_values,
    deduplicate_sections,
)
from aulario.functions.text import credits_in, normalize, strip
from aulario.operators.project import with_columns_evaluated_once
from aulario.sources.tables import ensure_min_partitions, read_table


def _read_section_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "section_sets").select("set_id", "sections")
    )


def _merged_section_values() -> Column:
    return labelled_values(deduplicate_sections(F.col("sections")))


def flatten_sections(
    df: DataFrame, synonyms: Mapping[str, str] = SYNONYMS
) -> DataFrame:
    """Replace ``sections`` with the 28 fields in a batch or streaming DataFrame, without a shuffle.

    Labels are matched in canonical form against ``synonyms``. When several labels map to the same
    field, the longest value is kept, with ties broken by earliest position.
    """
    flattened = with_columns_evaluated_once(
        df, _fields=best_field_values(_merged_section_values(), synonyms)
    )
    return flattened.select("*", *expand_field_columns("_fields")).drop(
        "sections", "_fields"
    )


def flatten_json(
    df: DataFrame, column: str = "json", synonyms: Mapping[str, str] = SYNONYMS
) -> DataFrame:
    """Like ``flatten_sections``, for JSON strings of the form ``{header: text or {label: value}}``.

    Adds an ``is_mapping`` column before the fields. If the input is null or not a valid JSON
    object, ``is_mapping`` is false and the fields are null.
    """
    parsed = with_columns_evaluated_once(df, _sections=sections_from_json(df[column]))
    values = labelled_values(deduplicate_sections(F.col("_sections")))
    flattened = with_columns_evaluated_once(
        parsed, _fields=best_field_values(values, synonyms)
    )
    new_columns = F.isnotnull("_sections").alias("is_mapping"), *expand_field_columns(
        "_fields"
    )
    return flattened.select("*", *new_columns).drop(column, "_sections", "_fields")


def sections_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each section set into the 28 fixed fields."""
    return flatten_sections(_read_section_sets(spark, data_dir))


def sections_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the headers and labels of each section set, keeping the last value."""
    deduplicated = deduplicate_sections(F.col("sections")).alias("sections")
    return _read_section_sets(spark, data_dir).select("set_id", deduplicated)


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise whitespace in each section body, preserving paragraph breaks."""
    normalized = F.coalesce(normalize(F.col("body")), F.lit("")).alias("normalized")
    return (
        _read_section_sets(spark, data_dir)
        .select("set_id", F.posexplode("sections.body").alias("section_pos", "body"))
        .select("set_id", "section_pos", normalized)
    )


def credits_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the credits of each section set, as raw text and as a number."""
    raw_credits = credits_text(deduplicate_sections(F.col("sections"))).alias(
        "credits_text"
    )
    section_sets = _read_section_sets(spark, data_dir).select("set_id", raw_credits)
    return section_sets.withColumn("cfu", credits_in(F.col("credits_text")))


def field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields with conflicting candidate values, and the label and value that were kept."""

    def find_multi_candidate_fields(ranked: Column) -> Column:
        candidates_by_field = F.transform(
            F.array_distinct(ranked["field"]),
            lambda field: F.filter(
                ranked, lambda candidate: candidate["field"] == field
            ),
        )
        return F.filter(candidates_by_field, lambda candidates: F.size(candidates) > 1)

    top_candidate = F.col("rivals")[0]
    values = F.col("vals")
    tied_values = F.filter(
        values, lambda value: F.length(value) == top_candidate["length"]
    )
    return (
        _read_section_sets(spark, data_dir)
        .select(
            "set_id",
            F.explode(
                let(
                    rank_field_candidates(_merged_section_values()),
                    find_multi_candidate_fields,
                )
            ).alias("rivals"),
        )
        .withColumn("vals", F.array_distinct(F.transform("rivals.val", strip)))
        .filter(F.size(values) > 1)
        .select(
            "set_id",
            top_candidate["field"].alias("field"),
            F.size("rivals").cast("bigint").alias("n_candidates"),
            F.size(values).cast("bigint").alias("n_values"),
            top_candidate["label"].alias("kept_label"),
            top_candidate["val"].alias("kept_val"),
            (F.size(tied_values) > 1).alias("by_order"),
        )
    )


def flatten_apostrophe_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field values that change when labels with a plain apostrophe are recognised."""

    def zip_old_and_new_values(pairs: Column) -> Column:
        return F.arrays_zip(
            constant_array(FIELDS),
            best_field_values(pairs, SYNONYMS),
            best_field_values(pairs, SYNONYMS_WITH_APOSTROPHES),
        )

    comparison = F.inline(let(_merged_section_values(), zip_old_and_new_values)).alias(
        "field", "old_val", "new_val"
    )
    section_sets = _read_section_sets(spark, data_dir)
    return section_sets.select("set_id", comparison).filter("NOT old_val <=> new_val")
