"""Pivot arrays of label-value pairs into one column per label, and unpivot them back.

Labels come from crawled pages and may be empty, differ only in case or contain any character. Raw
labels are therefore used only as values or CSV headers, never as column names or in SQL.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulario.functions.arrays import constant_array
from aulario.functions.cells import constant_label_dictionary, pivot_values
from aulario.operators.project import with_columns_evaluated_once


def map_columns_to_labels(
    df: DataFrame, pairs_col: str, order_by: Sequence[str] = ()
) -> dict[str, str]:
    """Return a mapping from a safe column name to each distinct label in ``pairs_col``.

    Entries are sorted by label, or by first occurrence in ``order_by`` order if it is given.
    Each column name consists of the label's index and its sanitized text.
    """
    sort_key = F.struct(*order_by, "position") if order_by else F.lit(0)
    labels_df = (
        df.select(
            *order_by, F.posexplode(f"{pairs_col}.label").alias("position", "label")
        )
        .filter("label IS NOT NULL")
        .groupBy("label")
        .agg(F.min(sort_key).alias("place"))
    )
    labels = (
        label for _, label in sorted(labels_df.select("place", "label").collect())
    )
    return {
        f"a{i}_{re.sub('[^a-z0-9]+', '_', label.lower())}": label
        for i, label in enumerate(labels)
    }


def deduplicate_headings(
    labels: Mapping[str, str], reserved: Iterable[str]
) -> dict[str, str]:
    """Use each column's label as its header, adding a numeric suffix if it is ``reserved``."""
    reserved = set(reserved)
    taken = reserved | set(labels.values())

    def add_suffix(label: str) -> str:
        return next(
            heading for n in count(2) if (heading := f"{label} ({n})") not in taken
        )

    return {
        name: add_suffix(label) if label in reserved else label
        for name, label in labels.items()
    }


def spread(df: DataFrame, pairs_col: str, labels: Mapping[str, str]) -> DataFrame:
    """Pivot ``pairs_col`` into the columns given by ``map_columns_to_labels``.

    If a label repeats, its last value is kept. Unlike ``pivot``, this operates within each row and
    needs no shuffle.
    """
    pairs_index = df.columns.index(pairs_col)
    columns = (f"_cells[{position}] AS {name}" for position, name in enumerate(labels))
    dictionary = constant_label_dictionary(labels.values())
    wide_df = with_columns_evaluated_once(
        df, _cells=pivot_values(F.col(pairs_col), dictionary)
    )
    return wide_df.selectExpr(
        *df.columns[:pairs_index], *columns, *df.columns[pairs_index + 1 :]
    )


def unpivot_non_empty_cells(
    wide_df: DataFrame, labels: Mapping[str, str], key: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the ``labels`` columns to a (``key``, ``label``, ``val``) row per non-empty cell."""
    cells = F.posexplode(F.array(*labels).cast("array<string>")).alias("column", "val")
    label = constant_array(labels.values())[F.col("column")].alias("label")
    return wide_df.select(*key, cells).filter("val != ''").select(*key, label, "val")
