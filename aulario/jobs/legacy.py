"""Jobs that flatten legacy-layout catalogues into year, department, course and teaching rows."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.extract import course, legacy
from aulario.extract.facts import Fact, extract_capture_facts, build_page_index
from aulario.fields import NO_SECTIONS_ERROR
from aulario.functions.arrays import deduplicate_keep_last, pair, pairs_or_empty
from aulario.functions.text import course_title, heading_code, format_boolean
from aulario.operators.ordered import with_row_number
from aulario.operators.wide import map_columns_to_labels
from aulario.plans import walk
from aulario.sources.folders import create_scratch_folder, materialize
from aulario.sources.outputs import Table, publish, quarantine
from aulario.sources.tables import read_captures, read_crawl
from aulario.sources.wide_csv import publish_wide_csv

log = logging.getLogger(__name__)

# Sort key within a site. Deeper positions are null on a parent row, so it sorts before its children.
_POSITION_COLUMNS = ("dept_pos", "course_pos", "link_pos", "module_pos")
_RECORD_FACTS = (legacy.legacy_status, legacy.legacy_record)
_READABLE_CONDITION = "status IN ('ok', 'no_data')"


@dataclass(frozen=True)
class _SheetStyle:
    """Row expressions. ``teaching_row`` can use ``legacy_record`` and the ``inherited`` columns."""

    course_facts: Sequence[Fact]
    course_cells: Column
    teaching_row: Column
    inherited: Sequence[str] = ()


def _labelled_style() -> _SheetStyle:
    """Fill course rows from general information and programme, and teaching rows from their record."""

    def to_cells(item: Column) -> Column:
        label = F.concat(F.lit("generali_"), item["label"])
        value = pair(label, item["val"])
        link = pair(F.concat(label, F.lit("_url")), item["link_url"])
        return F.when(item["link_url"].isNull(), F.array(value)).otherwise(
            F.array(value, link)
        )

    programme = F.col("programme")
    programme_cells = F.array(
        pair(
            F.lit("programma_disponibile"),
            format_boolean(programme["programma_disponibile"]),
        ),
        pair(F.lit("programma_testo"), programme["corso_descrizione"]),
    )
    cells = F.concat(
        pairs_or_empty(F.flatten(F.transform("general_info", to_cells))),
        programme_cells,
    )
    return _SheetStyle(
        [course.general_info, course.programme], cells, F.col("legacy_record")
    )


def _positional_style() -> _SheetStyle:
    """Select course cells by position; teachings inherit the course row and override its cells."""
    merged_cells = deduplicate_keep_last(
        F.concat("course.cells", "legacy_record.cells")
    )
    return _SheetStyle(
        [course.positional_cells],
        pairs_or_empty(F.col("positional_cells")),
        F.col("course").withField("cells", merged_cells),
        inherited=["course"],
    )


def _crawl_courses(
    departments: DataFrame, pages: DataFrame, style: _SheetStyle
) -> DataFrame:
    heading = F.col("titolo_corso")
    row = F.struct(
        heading_code(heading).alias("code"),
        course_title(heading).alias("title"),
        style.course_cells.alias("cells"),
    )
    links = walk.walk_courses(departments, pages, *style.course_facts)
    return links.select(
        *walk.COURSE_PATH, "course_url", "status", "list_url", row.alias("course")
    )


def _crawl_teachings(
    courses: DataFrame, pages: DataFrame, style: _SheetStyle
) -> DataFrame:
    listings = walk.join_linked_pages(
        courses, "list_url", walk.get_listed_teachings(pages), "inner"
    )
    link_columns = "site_id", "year_pos", *_POSITION_COLUMNS, "teaching_url"
    links = materialize(
        listings.select(*link_columns, *style.inherited), "teaching-links"
    )
    records = pages.select("url", "legacy_status", "legacy_record")
    status = F.coalesce("legacy_status", F.lit("no_data"))
    return (
        walk.join_linked_pages(
            links, "teaching_url", records, spread_by=walk.COURSE_PATH
        )
        .withColumns(
            {"status": status, "row": F.when(status == "ok", style.teaching_row)}
        )
        .select(*link_columns, "status", "row")
    )


def _order_depth_first(*levels: DataFrame) -> DataFrame:
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), levels)
    numbered_rows = with_row_number(rows, ["site_id"], _POSITION_COLUMNS, "seq")
    return numbered_rows.select(
        "site_id", "seq", "kind", "code", "title", "url", "cells"
    )


def _build_sheet(
    spark: SparkSession, data_dir: str, output_dir: str, style: _SheetStyle
) -> DataFrame:
    """Build the rows of each legacy-layout site, numbered depth-first; quarantine unusable pages."""
    sites, captures = read_crawl(spark, data_dir)
    pages = build_page_index(
        captures,
        *walk.COURSE_FACTS,
        *walk.LIST_FACTS,
        *_RECORD_FACTS,
        *style.course_facts,
    )
    year_options = walk.walk_years(sites.filter("layout = 'plain'"), pages)
    years = materialize(year_options.filter("is_selected"), "years")
    departments = materialize(walk.walk_departments(years, pages), "departments")
    courses = materialize(_crawl_courses(departments, pages, style), "courses")
    teachings = materialize(_crawl_teachings(courses, pages, style), "teachings")

    unreadable = walk.count_rejected_links(
        teachings.filter(f"NOT {_READABLE_CONDITION}"), "teaching", "teaching_url"
    )
    rejects = walk.find_broken_links(departments, courses).union(unreadable)
    quarantine(rejects, f"{output_dir}/link_quarantine")
    return _order_depth_first(
        years.selectExpr("site_id", "'year' AS kind", "anno_immatricolazione AS title"),
        departments.filter("status = 'ok'").selectExpr(
            "site_id", "dept_pos", "'department' AS kind", "dipartimento AS title"
        ),
        courses.filter("status = 'ok'").selectExpr(
            "site_id", "dept_pos", "course_pos", "'course' AS kind", "course.*"
        ),
        teachings.filter("status = 'ok'").selectExpr(
            "site_id", *_POSITION_COLUMNS, "'teaching' AS kind", "row.*"
        ),
        teachings.filter("status = 'no_data'").selectExpr(
            "site_id", *_POSITION_COLUMNS, "'no_data' AS kind", "teaching_url AS url"
        ),
    )


def legacy_catalog_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the legacy-layout catalogues to the ``sheet`` table and return this run's rows."""
    output_dir = output_dir or create_scratch_folder(spark, "sheet")
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    rows = _build_sheet(spark, data_dir, output_dir, _labelled_style()).withColumn(
        "run", F.lit(run_id)
    )
    table = Table.like(rows, f"{output_dir}/sheet")
    n_rows = table.append(rows)
    log.info("%d rows appended to %s as run %s", n_rows, table.path, run_id)
    return table.read().filter(F.col("run") == run_id).drop("run")


def prototype_catalog_sheet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace ``overlaid_sheet``, where each teaching's cells are merged into its course's row."""
    output_dir = output_dir or create_scratch_folder(spark, "sheet")
    rows = _build_sheet(spark, data_dir, output_dir, _positional_style())
    return publish(rows, f"{output_dir}/overlaid_sheet")


def spreadsheet_cells() -> Column:
    """Return a sheet row's cells, prefixed with its code, title or URL, labelled by row kind."""
    code, title = F.col("code"), F.col("title")
    leading_values_by_kind = {
        "year": {"anno_immatricolazione": title},
        "department": {"dipartimento": title},
        "course": {"id_corso": code, "titolo_corso": title},
        "teaching": {"id_insegnamento": code, "titolo_insegnamento": title},
        "no_data": {
            "dati_presenti": "False",
            "motivo": NO_SECTIONS_ERROR,
            "url": F.col("url"),
        },
    }
    leading_cells = [
        F.when(F.col("kind") == kind, pair(F.lit(label), F.lit(value)))
        for kind, values in leading_values_by_kind.items()
        for label, value in values.items()
    ]
    return F.concat(
        F.array_compact(F.array(*leading_cells)), pairs_or_empty(F.col("cells"))
    )


def legacy_sheet_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the legacy-layout catalogues as a wide CSV; return the non-empty cells as read back.

    ``sheet_csv`` has the site ID and row number, followed by one column per label in order of first
    appearance.
    """
    output_dir = output_dir or create_scratch_folder(spark, "sheet")
    sheet = _build_sheet(spark, data_dir, output_dir, _labelled_style())
    key_columns = ["site_id", "seq"]
    rows = materialize(
        sheet.select(*key_columns, spreadsheet_cells().alias("cells")), "cells"
    )
    labels = map_columns_to_labels(rows, "cells", key_columns)
    return publish_wide_csv(
        rows, key_columns, "cells", labels, f"{output_dir}/sheet_csv"
    )


def legacy_teaching_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each capture with the legacy rules into positionally paired cells or a no-data record.

    Pages that have sections but no heading or accordion go to ``page_quarantine`` instead.
    """
    output_dir = output_dir or create_scratch_folder(spark, "legacy-records")
    facts = extract_capture_facts(read_captures(spark, data_dir), *_RECORD_FACTS)
    pages = materialize(
        facts.withColumnRenamed("legacy_status", "status"), "legacy-pages"
    )
    rejects = pages.filter(f"NOT {_READABLE_CONDITION}").selectExpr(
        "page_id", "url", "status AS reason"
    )
    quarantine(rejects, f"{output_dir}/page_quarantine")
    has_data = F.col("status") == "ok"
    return pages.filter(_READABLE_CONDITION).select(
        "page_id",
        "url",
        has_data.alias("dati_presenti"),
        F.when(~has_data, NO_SECTIONS_ERROR).alias("motivo"),
        F.col("legacy_record.code").alias("id_insegnamento"),
        F.col("legacy_record.title").alias("titolo_insegnamento"),
        "legacy_record.cells",
    )
