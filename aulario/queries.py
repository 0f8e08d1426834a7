"""Registry of all queries and jobs by name, used by the CLI and by schedulers."""

from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from aulario.jobs import (
    backfill,
    crawl,
    csv_files,
    legacy,
    merge,
    recovery,
    refetch,
    refresh,
    runs,
    wide,
)
from aulario.plans import (
    catalog,
    exports,
    fetches,
    history,
    labels,
    learned,
    links,
    modules,
    pages,
    redesigns,
    sections,
    sheets,
    templates,
    walk,
)
from aulario.streaming import monitors

Query = Callable[..., DataFrame]

_ALL_QUERIES = (
    # Single-page extraction
    pages.page_snapshot,
    pages.page_links,
    pages.page_text,
    pages.teaching_titles,
    pages.page_sections,
    pages.section_entries,
    pages.positional_pairs,
    pages.heading_parts,
    pages.course_general_info,
    pages.course_programme,
    pages.prototype_course_cells,
    pages.web_page_summary,
    pages.pairing_disagreements,
    # Sections and labels
    sections.sections_flatten,
    sections.text_normalize,
    sections.sections_last_wins,
    sections.field_conflicts,
    sections.credits_extract,
    sections.flatten_apostrophe_repair,
    labels.label_canonical,
    labels.synonym_lookup,
    labels.unmapped_labels,
    labels.synonym_suggestions,
    # Catalogue traversal and links
    walk.year_options,
    walk.department_links,
    walk.course_links,
    walk.teaching_cards,
    walk.module_expand_gated,
    walk.module_expand_all,
    walk.catalog_hierarchy,
    walk.courses_without_teachings,
    walk.catalog_dead_ends,
    modules.module_links,
    modules.gate_missed_modules,
    modules.module_credit_check,
    modules.module_closure,
    links.crawl_frontier,
    links.crawl_depth,
    catalog.course_teaching_counts,
    fetches.attempt_resolve,
    fetches.approx_site_coverage,
    fetches.approx_fetch_latency,
    fetches.approx_hot_urls,
    # Queries over the output of previous runs
    exports.teaching_id_collisions,
    exports.field_completeness,
    exports.flush_report,
    exports.course_running_totals,
    exports.course_teachings_join,
    exports.credits_rollup,
    exports.teacher_workload,
    exports.course_sharing_groups,
    history.teaching_history,
    history.offer_year_changes,
    sheets.marker_fill_down,
    sheets.sheet_column_union,
    sheets.teachings_union,
    # Machine learning and inference
    learned.learned_section_field,
    learned.learned_sector_fill,
    templates.page_template_clusters,
    redesigns.recrawl_outcomes,
    redesigns.redesign_selector_hints,
    # Jobs that write tables
    refetch.refetch_queue,
    merge.teaching_export_dedupe,
    merge.teaching_upsert,
    merge.course_upsert,
    csv_files.course_csv_import,
    csv_files.teaching_csv_roundtrip,
    wide.course_wide_table,
    crawl.catalog_courses_export,
    crawl.catalog_teachings_export,
    crawl.catalog_incremental_append,
    legacy.legacy_teaching_records,
    legacy.legacy_catalog_sheet,
    legacy.prototype_catalog_sheet,
    legacy.legacy_sheet_csv,
    runs.sheet_runs_export,
    runs.legacy_runs_export,
    backfill.catalog_backfill_resume,
    refresh.catalog_refresh,
    recovery.redesign_record_recovery,
    monitors.stream_request_outcomes,
    monitors.stream_fetch_health,
    monitors.stream_run_progress,
)
QUERIES: dict[str, Query] = {query.__name__: query for query in _ALL_QUERIES}


def load_equivalent_sql(query: Query) -> str | None:
    """Load the equivalent DuckDB SQL from the query's package, or return None if there is none."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
