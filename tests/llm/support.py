"""Helpers for building small test corpora. All texts and ids are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "row kept component_id size digest tokens n_tokens cell place version removed verdict score "
    "node part length ids number offset topic document fingerprint licenses _salt"
).split()
_SYLLABLES = {
    "en": "th he in er an ing ed ly wh ou st".split(),
    "de": "sch ei en ung keit ch zu ü pf ver".split(),
    "fr": "eau oi é qu ment aux è ai ç on le".split(),
}


def words(seed, count, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def prose(seed, count, lang="en"):
    return " ".join(words(seed, count, lang))


def documents(spark, rows: Iterable[tuple]):
    """Create a documents DataFrame from (id, text) rows with optional language and source."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    full_rows = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def find_component_roots(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return {node: find(node) for node in nodes}
