"""Incrementally refresh the all-years teaching table as new captures arrive.

The table is a materialized view over the pages, maintained with the counting algorithm. Its state
tables hold the facts of every page and every traversal visit with its path count, keyed by address.
When a page changes, the job looks up its visits, retracts the paths through its old links and adds
those through its new ones. Only this delta is propagated, and a teaching is retained as long as
at least one path leads to it.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aulario.extract import teaching
from aulario.extract.facts import (
    Fact,
    current_pages,
    extract_facts,
    limit_page_batch_size,
)
from aulario.fields import FIELDS
from aulario.functions.urls import address
from aulario.operators.dedupe import latest
from aulario.operators.joins import disable_broadcast
from aulario.plans import catalog, visits
from aulario.plans.exports import TEACHING_KEY
from aulario.plans.teachings import TEACHING_COLUMNS
from aulario.plans.visits import STEP_FACTS, VISIT_KEY, Level
from aulario.plans.walk import join_linked_pages
from aulario.sources.folders import (
    MaterializeFn,
    create_scratch_folder,
    materialize,
    staged_by,
    workspace,
)
from aulario.sources.outputs import DIGEST_COLUMN
from aulario.sources.revisions import ChangeLogTable, RevisionLog
from aulario.sources.tables import CAPTURE_ORDER, SCHEMAS, read_crawl

log = logging.getLogger(__name__)

INITIAL_LOAD_CUTOFF = "2025-09-15T00:00:00Z"
COMPACT_EVERY = 50
# A batch that makes up at least this share of the stored pages uses one full scan, not lookups.
BULK_SHARE = 0.25
# Salt each address's visits across this many keys to avoid skew: most courses may share a page.
_SPREAD_FACTOR = 32
_VISIT_CONTEXT_KEY = ["site_id", "context"]
_VISITS_SCHEMA = "site_id bigint, level int, context string, url string, n_paths bigint"
_ROW_COLUMNS = ("site_id", *TEACHING_COLUMNS)
_COMPARED_COLUMNS = ("title", "cfu", *FIELDS)
_CHANGE_TYPES = ("added", "changed", "removed")


def _with_row_diff(df: DataFrame) -> DataFrame:
    """Add ``change`` and ``changed_fields`` by comparing the nullable ``old`` and ``new`` rows."""
    diff_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in _COMPARED_COLUMNS
    )
    in_both = F.isnotnull("old") & F.isnotnull("new")
    changed_fields = F.when(
        in_both, F.expr(f"array_compact(array({diff_sql}))")
    ).otherwise(F.array())
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.size("changed_fields") > 0, "changed")
        .otherwise("same")
    )
    return df.withColumn("changed_fields", changed_fields).withColumn(
        "change", change_type
    )


def _compute_path_deltas(affected_visits: DataFrame, changed: DataFrame) -> DataFrame:
    """Return path count deltas: negative for a page's ``old`` links, positive for its ``new``."""
    signed_pages_sql = (
        "inline(array(struct(old AS page, -1 AS sign), struct(new AS page, 1 AS sign)))"
    )
    joined = join_linked_pages(
        affected_visits, "url", changed, "inner", _VISIT_CONTEXT_KEY
    )
    signed_visits = joined.selectExpr(*VISIT_KEY, "n_paths", signed_pages_sql)
    return visits.step(
        signed_visits, visits.next_visits_for_any_level(F.col("page")), F.col("sign")
    )


class LiveTeachings:
    """The ``live_teachings`` table and the ``live_*`` state tables used to refresh it."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._revisions = RevisionLog(spark, f"{output_dir}/live_revisions")

        def open_table(
            name: str, schema: StructType, key: Sequence[str], merge_fn
        ) -> ChangeLogTable:
            return ChangeLogTable(
                self._revisions, f"{output_dir}/live_{name}", schema, key, merge_fn
            )

        def sum_path_counts(df: DataFrame) -> DataFrame:
            return visits.consolidate_visits(
                df, *df.drop(*VISIT_KEY, "n_paths", "revision").columns
            )

        keep_latest = partial(latest, key=[DIGEST_COLUMN], order=["revision"])
        empty_captures = spark.createDataFrame([], SCHEMAS["catalog_pages"])
        pages_schema = extract_facts(
            empty_captures, *catalog.TEACHING_TABLE_FACTS
        ).schema
        links_schema = StructType.fromDDL(
            f"{_VISITS_SCHEMA}, address string, spread int"
        )
        column_types = {"site_id": "bigint", "cfu": "int", "n_paths": "bigint"}
        teachings_ddl = ", ".join(
            f"{name} {column_types.get(name, 'string')}"
            for name in (*_ROW_COLUMNS, "n_paths")
        )
        self._pages = open_table("pages", pages_schema, ["url"], keep_latest)
        self._homes = open_table(
            "homes", StructType.fromDDL(_VISITS_SCHEMA), ["site_id"], sum_path_counts
        )
        self._links = open_table(
            "links", links_schema, ["address", "spread"], sum_path_counts
        )
        self._teachings = open_table(
            "teachings", StructType.fromDDL(teachings_ddl), TEACHING_KEY, keep_latest
        )

    def read(self) -> DataFrame:
        """Return the current teachings, including error rows."""
        return self._teachings.read().filter("n_paths > 0").drop("n_paths")

    def compact(self) -> None:
        """Rewrite all tables without their superseded rows."""
        for table in (self._pages, self._homes, self._links, self._teachings):
            table.compact()

    def _facts_at(self, links: DataFrame, url: str, facts: Sequence[Fact]) -> DataFrame:
        lookup_keys = links.select(address(F.col(url)).alias("url"))
        return self._pages.read(lookup_keys, ["url", *(fact.name for fact in facts)])

    def _load_pages(self, captures: DataFrame) -> None:
        """Run the initial page load, when there are no stored pages to compare against."""
        with limit_page_batch_size(captures.sparkSession):
            incoming = current_pages(captures, *catalog.TEACHING_TABLE_FACTS)
            self._pages.append(incoming.select(*self._pages.schema.names))

    def _store_pages(
        self, captures: DataFrame, materialize_fn: MaterializeFn
    ) -> DataFrame:
        """Upsert the captured pages and return the ``old`` and ``new`` links of changed pages."""
        fact_names = [fact.name for fact in catalog.TEACHING_TABLE_FACTS]
        capture_order = F.struct(*CAPTURE_ORDER)
        facts = F.struct(*fact_names)
        with limit_page_batch_size(captures.sparkSession):
            incoming = materialize_fn(
                current_pages(captures, *catalog.TEACHING_TABLE_FACTS)
            )
        stored = self._pages.read(incoming).select(
            "url", capture_order.alias("age"), facts.alias("old")
        )
        joined = incoming.join(disable_broadcast(stored), "url", "left")
        old_links, new_links = (
            side.dropFields(teaching.record.name) for side in (F.col("old"), facts)
        )
        compared = joined.withColumns(
            {"differs": ~facts.eqNullSafe(F.col("old")), "old": old_links}
        )
        upserts = materialize_fn(
            compared.filter(F.isnull("age") | (F.col("age") < capture_order))
        )
        self._pages.append(upserts.select(*self._pages.schema.names))
        return upserts.filter("differs").select("url", "old", new_links.alias("new"))

    def _visits_to(self, pages: DataFrame) -> DataFrame:
        salted_keys = pages.selectExpr(
            "url AS address", f"explode(sequence(0, {_SPREAD_FACTOR - 1})) AS spread"
        )
        return self._links.read(salted_keys, [*VISIT_KEY, "n_paths"])

    @contextmanager
    def _page_finder(
        self, use_full_scan: bool
    ) -> Iterator[Callable[[DataFrame, Level], DataFrame]]:
        """Yield a function that looks up the pages needed to expand one level's visits.

        Looking up many addresses scans the whole table, and each level needs its own lookup.
        With ``use_full_scan``, the table is scanned once and the pages with links are staged.
        """
        if not use_full_scan:
            yield lambda frontier, level: self._facts_at(
                frontier, "url", STEP_FACTS[level]
            )
            return

        def get_column_names(facts: Sequence[Fact]) -> list[str]:
            return ["url", *(fact.name for fact in facts)]

        pages = self._pages.read(columns=get_column_names(catalog.TEACHING_LINK_FACTS))
        with staged_by(
            visits.explode_pages_by_level(pages), "level", "steps"
        ) as staged_pages:
            yield lambda _, level: visits.filter_by_level(staged_pages, level).select(
                get_column_names(STEP_FACTS[level])
            )

    def _walk_on(
        self, deltas: DataFrame, materialize_fn: MaterializeFn, use_full_scan: bool
    ) -> DataFrame:
        """Return the visit deltas and all they propagate to on current pages, level by level."""
        results, pending_by_level = [], defaultdict(list)

        def enqueue(df: DataFrame) -> None:
            observation = Observation()
            results.append(
                materialize_fn(
                    visits.consolidate_visits(df).observe(
                        observation, F.collect_set("level")
                    )
                )
            )
            for level in map(Level, *observation.get.values()):
                pending_by_level[level].append(
                    visits.filter_by_level(results[-1], level)
                )

        enqueue(deltas)
        needs_expansion = any(level in pending_by_level for level in STEP_FACTS)
        with self._page_finder(use_full_scan and needs_expansion) as lookup_pages:
            for level in STEP_FACTS:
                if level in pending_by_level:
                    frontier = reduce(DataFrame.union, pending_by_level[level])
                    pages = lookup_pages(frontier, level).select(
                        "url", F.struct("*").alias("page")
                    )
                    joined = join_linked_pages(
                        frontier, "url", pages, spread_by=_VISIT_CONTEXT_KEY
                    )
                    enqueue(
                        visits.step(joined, visits.next_visits(level, F.col("page")))
                    )
        return reduce(DataFrame.union, results)

    def _store_teachings(
        self, affected_visits: DataFrame, materialize_fn: MaterializeFn
    ) -> DataFrame:
        """Rebuild the affected teachings, update their path counts and return the changed rows."""
        key = list(TEACHING_KEY)
        path_deltas = affected_visits.groupBy("site_id", "context", "url").agg(
            F.sum("n_paths")
        )
        links = materialize_fn(path_deltas.toDF(*key, "gained"))
        records = self._facts_at(links, "source_url", [teaching.record])
        old_row = F.when(F.col("n_paths") > 0, F.struct(*_ROW_COLUMNS)).alias("old")
        stored = self._teachings.read(links).select(*key, old_row, "n_paths")
        compared = (
            catalog.build_teaching_table(links, records, "gained")
            .join(disable_broadcast(stored), key, "left")
            .withColumn("n_paths", F.zeroifnull("n_paths") + F.col("gained"))
            .withColumn("new", F.when(F.col("n_paths") > 0, F.struct(*_ROW_COLUMNS)))
            .filter("gained != 0 OR NOT old <=> new")
        )
        observation = Observation()
        change_counts = (
            F.count_if(F.col("change") == change).alias(change)
            for change in _CHANGE_TYPES
        )
        diffed = _with_row_diff(compared).withColumn("row", F.coalesce("new", "old"))
        flattened = diffed.select("row.*", "n_paths", "change", "changed_fields")
        changes = materialize(flattened.observe(observation, *change_counts), "changes")
        self._teachings.append(changes.select(*_ROW_COLUMNS, "n_paths"))
        log.info(
            "%d teachings added, %d changed, %d removed",
            *map(observation.get.get, _CHANGE_TYPES),
        )
        return changes.filter("change != 'same'").drop("n_paths")

    def refresh(self, sites: DataFrame, captures: DataFrame) -> DataFrame:
        """Update the table to match a full reload of all ``sites`` and all captures so far.

        ``captures`` holds only the new captures, in any order. Returns the added, changed and
        removed rows with ``change`` and ``changed_fields``. An interrupted job commits nothing.
        """
        if self._revisions.number % COMPACT_EVERY == COMPACT_EVERY - 1:
            self.compact()
        with self._revisions.change(), workspace(
            sites.sparkSession, "refresh"
        ) as materialize_fn:
            retracted_seeds = self._homes.read().withColumn(
                "n_paths", -F.col("n_paths")
            )
            seed_deltas = materialize_fn(
                visits.consolidate_visits(
                    visits.get_seed_visits(sites).union(retracted_seeds)
                )
            )
            self._homes.append(seed_deltas)

            if bytes_before := self._pages.n_bytes():
                changed_pages = self._store_pages(captures, materialize_fn)
                changed_page_visits = materialize_fn(self._visits_to(changed_pages))
                initial_deltas = seed_deltas.union(
                    _compute_path_deltas(changed_page_visits, changed_pages)
                )
            else:
                self._load_pages(captures)
                initial_deltas, changed_page_visits = seed_deltas, seed_deltas.limit(0)
            use_full_scan = bytes_before <= (1 - BULK_SHARE) * self._pages.n_bytes()
            visit_deltas = self._walk_on(initial_deltas, materialize_fn, use_full_scan)
            salt = F.pmod(F.hash(*_VISIT_CONTEXT_KEY), F.lit(_SPREAD_FACTOR))
            key_columns = {"address": address(F.col("url")), "spread": salt}
            self._links.append(visit_deltas.withColumns(key_columns))
            affected_visits = visit_deltas.union(
                changed_page_visits.withColumn("n_paths", F.lit(0))
            )
            return self._store_teachings(
                visits.filter_by_level(affected_visits, Level.TEACHING), materialize_fn
            )


def refresh_teachings(
    sites: DataFrame, captures: DataFrame, output_dir: str
) -> DataFrame:
    """Run ``LiveTeachings.refresh`` and report the status of every key stored before or after."""
    table = LiveTeachings(sites.sparkSession, output_dir)
    key = list(TEACHING_KEY)
    changes = table.refresh(sites, captures)
    unchanged = table.read().join(changes, key, "left_anti")
    unchanged_report = unchanged.withColumns(
        {"change": F.lit("same"), "changed_fields": F.array()}
    )
    report_columns = "change", "changed_fields", "id_insegnamento", "title", "cfu"
    return changes.unionByName(unchanged_report).select(
        *key, *report_columns, F.isnotnull("error").alias("is_error")
    )


def catalog_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loaded_before: str = INITIAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load the captures before ``loaded_before``, then apply the rest and report the changes."""
    output_dir = output_dir or create_scratch_folder(spark, "refresh")
    sites, captures = read_crawl(spark, data_dir)
    is_before_cutoff = F.col("captured_at") < F.lit(loaded_before).cast("timestamp")
    LiveTeachings(spark, output_dir).refresh(sites, captures.filter(is_before_cutoff))
    return refresh_teachings(sites, captures.filter(~is_before_cutoff), output_dir)
