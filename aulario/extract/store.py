"""Persistent cache of extracted facts, shared across jobs so that each page is parsed only once."""

import hashlib
import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aulario.functions import markup, nesting, references, tags
from aulario.operators.dedupe import latest
from aulario.operators.joins import apply_bloom_filter, salted_join
from aulario.sources.captures import CaptureFiles, filter_by_files, markup_digest
from aulario.sources.folders import materialize, materialize_and_count
from aulario.sources.outputs import BucketedTable
from aulario.sources.tables import CAPTURE_ORDER

log = logging.getLogger(__name__)


def compute_extractor_version(expressions: Mapping[str, Column]) -> str:
    """Return a hash that changes whenever the HTML parser or any of the expressions changes."""

    def canonicalize(expr: Column) -> str:
        aliases: dict[str, str] = {}  # Spark renumbers lambda variables on each use
        return re.sub(
            r"\b[xyz]_\d+\b",
            lambda m: aliases.setdefault(m[0], f"v{len(aliases)}"),
            str(expr),
        )

    parser_sources = map(inspect.getsource, (markup, nesting, references, tags))
    parts = [
        *parser_sources,
        *(
            f"{name} = {canonicalize(expressions[name])}"
            for name in sorted(expressions)
        ),
    ]
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def _with_content_hash(df: DataFrame) -> DataFrame:
    hash_input = F.concat_ws(" ", F.hex("_markup"), "url")
    return df.withColumn("content", F.unhex(F.sha2(hash_input, 256)))


@dataclass(frozen=True)
class FactStore:
    """A bucketed table of facts keyed by ``content``, a hash of the page's URL and HTML.

    ``parse`` takes captures with a ``content`` column and returns one row of facts per distinct
    value. The URL is included in the hash because links are resolved against it.
    """

    path: str
    parse: Callable[[DataFrame], DataFrame]

    def latest_per(
        self,
        key: str,
        captures: DataFrame,
        fact_names: Sequence[str],
        loaded_only: bool = False,
    ) -> DataFrame:
        """Return the latest capture per ``key``, with its HTML replaced by the named facts.

        Pages missing from the store are parsed and their facts appended. If the captures can be
        traced to their source files, HTML is read only from new files and files containing missing
        pages. Otherwise all HTML is hashed. ``loaded_only`` skips captures without HTML.
        """
        hashed_df = _with_content_hash(captures.withColumn("_markup", markup_digest()))
        if files := CaptureFiles.behind(captures):
            digests_df = _with_content_hash(files.with_digests(captures))
        else:
            digests_df = hashed_df.withColumn("_file", F.lit(0))
        if loaded_only:
            digests_df = digests_df.filter("octet_length(_markup) > 0")
        latest_df = materialize(
            latest(digests_df.drop("html", "_markup"), [key], CAPTURE_ORDER), "contents"
        )
        table = BucketedTable.like(self.parse(hashed_df), self.path, key=["content"])
        content_keys_df = latest_df.groupBy("content").agg(F.min("_file").alias("file"))
        missing_df, n_missing = materialize_and_count(
            table.lacking(content_keys_df), "contents"
        )
        if n_missing:
            candidates_df = (
                filter_by_files(hashed_df, missing_df) if files else hashed_df
            )
            table.append_new(
                self.parse(apply_bloom_filter(candidates_df, missing_df, "content"))
            )
        log.info("%d pages parsed for %s", n_missing, self.path)
        facts_df = table.matching(latest_df).select("content", *fact_names)
        joined_df = salted_join(latest_df, facts_df, ["content"], [key], "inner")
        return joined_df.select(*captures.drop("html").columns, *fact_names)
