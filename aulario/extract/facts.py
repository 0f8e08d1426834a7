"""Extraction of narrow columns, called facts, from captured pages.

HTML is by far the largest data stored, so it is parsed and dropped in the task that scans it.
Only the facts a job requests are shuffled. If the session has a fact store configured, facts are
looked up there and only pages missing from the store are parsed.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cache, reduce
from importlib import import_module
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract.store import FactStore, compute_extractor_version
from aulario.functions.markup import with_parsed_page
from aulario.operators.dedupe import latest, null_if_superseded
from aulario.operators.project import with_columns_evaluated_once
from aulario.session import overridden
from aulario.sources.folders import materialize, get_store_folder
from aulario.sources.tables import CAPTURE_ORDER

PAGE_BATCH_BYTES = 4 * 2**20

# Facts from these modules are stored together, so other jobs can reuse one job's parsing.
_SHARED_STORE_MODULES = ("navigation", "course", "teaching", "legacy")

# Numeric character reference for a hyphen or ASCII letter, which could encode part of a class name.
_ENCODED_LETTER_PATTERN = (
    r"(?i)&#(?:0*(?:45|[6-9]\d|1[0-2]\d)(?!\d)|x0*(?:2d|[4-7][\da-f])(?![\da-f]))"
)


@dataclass(frozen=True)
class Fact:
    """A named column expression over a parsed page.

    ``marker`` is a class name or id that must be present for the expression to match anything.
    Parsing may be skipped for pages that do not contain it, in which case the fact is null.
    """

    name: str
    marker: str | None
    column: Callable[..., Column]


def fact(marker: str | None = None) -> Callable[[Callable[[], Column]], Fact]:
    """Return a decorator that wraps an expression builder in a ``Fact`` of the same name."""
    return lambda builder: Fact(builder.__name__, marker, cache(builder))


def limit_page_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to ``PAGE_BATCH_BYTES`` within a ``with`` block.

    A worker holds one batch in memory while reading the next, and a default batch contains ten
    thousand pages, up to 64 MB. The block must include the action that triggers parsing.
    """
    return overridden(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(PAGE_BATCH_BYTES)}
    )


def _prefilter_html(html: Column, facts: Sequence[Fact]) -> Column:
    markers = {fact_def.marker for fact_def in facts}
    if None in markers:
        return html
    has_marker = reduce(or_, (html.contains(marker) for marker in sorted(markers)))
    return F.when(
        has_marker | (html.contains("&#") & html.rlike(_ENCODED_LETTER_PATTERN)), html
    )


def _read(
    pages: DataFrame, facts: Sequence[Fact], dedup_key: str | None = None
) -> DataFrame:
    """Extract facts and a ``_parsed`` flag, not parsing rows superseded in-batch on ``dedup_key``."""
    html = _prefilter_html(F.col("html"), facts)
    if dedup_key:
        html = null_if_superseded(html, dedup_key, CAPTURE_ORDER)
    columns = {fact_def.name: fact_def.column() for fact_def in facts}
    parsed_df = with_parsed_page(pages, html)
    return with_columns_evaluated_once(
        parsed_df, **columns, _parsed=F.isnotnull("page")
    ).drop("html", "page")


def _parse_latest_captures(
    key: str, captures: DataFrame, facts: Sequence[Fact]
) -> DataFrame:
    # Duplicate captures tie and only one per batch is parsed, so use _parsed as the tie-breaker.
    return latest(_read(captures, facts, key), [key], [*CAPTURE_ORDER, "_parsed"]).drop(
        "_parsed"
    )


def _get_fact_store(facts: Sequence[Fact], folder: str) -> FactStore:
    modules = (
        vars(import_module(f"{__package__}.{name}")) for name in _SHARED_STORE_MODULES
    )
    shared_facts = [
        obj for module in modules for obj in module.values() if isinstance(obj, Fact)
    ]
    stored_facts = shared_facts if set(facts) <= set(shared_facts) else facts
    expressions = {f.name: f.column() for f in stored_facts}

    def parse(captures: DataFrame) -> DataFrame:
        return _parse_latest_captures("content", captures, stored_facts).select(
            "content", *sorted(expressions)
        )

    version = compute_extractor_version(
        {f"{f.name} if {f.marker}": expressions[f.name] for f in stored_facts}
    )
    return FactStore(f"{folder}/facts/{version}", parse)


def _get_latest_facts(
    key: str, captures: DataFrame, facts: Sequence[Fact], loaded_only: bool = False
) -> DataFrame:
    if folder := get_store_folder(captures.sparkSession):
        fact_names = list(dict.fromkeys(fact_def.name for fact_def in facts))
        return _get_fact_store(facts, folder).latest_per(
            key, captures, fact_names, loaded_only
        )
    if loaded_only:
        captures = captures.filter(F.isnotnull("html"))
    return _parse_latest_captures(key, captures, facts)


def extract_facts(pages: DataFrame, *facts: Fact) -> DataFrame:
    """Replace ``html`` with the given facts in each row. Requires ``url``; supports streaming."""
    return _read(pages, facts).drop("_parsed")


def extract_capture_facts(captures: DataFrame, *facts: Fact) -> DataFrame:
    """Return one row per capture with its facts, including superseded captures."""
    return _get_latest_facts("page_id", captures, facts)


def filter_captures_with_fact(captures: DataFrame, fact_def: Fact) -> DataFrame:
    """Return one row per capture for which the fact is not null."""
    if get_store_folder(captures.sparkSession):
        return extract_capture_facts(captures, fact_def).filter(
            F.isnotnull(fact_def.name)
        )
    matched_df = _read(captures, [fact_def], "page_id").filter(
        F.col("_parsed") & F.isnotnull(fact_def.name)
    )
    return matched_df.drop("_parsed").dropDuplicates(["page_id"])


def current_pages(captures: DataFrame, *facts: Fact) -> DataFrame:
    """Return the latest capture with non-null HTML for each URL, along with its facts."""
    return _get_latest_facts("url", captures, facts, loaded_only=True)


def build_page_index(captures: DataFrame, *facts: Fact) -> DataFrame:
    """Materialize ``current_pages`` as a scratch table for jobs that do repeated page lookups."""
    with limit_page_batch_size(captures.sparkSession):
        return materialize(current_pages(captures, *facts), "pages")
