"""Input table schemas and readers. Explicit schemas avoid a schema inference job on read."""

from pyspark.sql import DataFrame, SparkSession

from aulario.fields import FIELDS
from aulario.functions.arrays import PAIRS_TYPE

CAPTURE_ORDER = ("captured_at", "page_id")
# Metadata key for the source table of the ``html`` column. Transforming the column drops it.
ORIGIN = "origin"

_CAPTURE_SCHEMA = (
    "page_id bigint, url string, host string, captured_at timestamp, html string"
)
_EXPORT_LINE_SCHEMA = (
    "row_id bigint, site_id bigint, run_id bigint, flush_no int, written_at timestamp"
)
_FIELDS_SCHEMA = ", ".join(f"{field} string" for field in FIELDS)

SCHEMAS = {
    "catalog_sites": "site_id bigint, home_url string, layout string, site_name string",
    "catalog_pages": _CAPTURE_SCHEMA,
    "recrawl_pages": _CAPTURE_SCHEMA,
    "teaching_requests": "request_id bigint, id_corso string, url string, requested_at timestamp",
    "fetch_log": (
        "attempt_id bigint, request_id bigint, url string, host string, attempt int, "
        "started_at timestamp, elapsed_ms int, ok boolean, page_id bigint, error string"
    ),
    "section_sets": (
        "set_id bigint, source_url string, "
        f"sections array<struct<header:string,body:string,entries:{PAIRS_TYPE}>>"
    ),
    "course_exports": (
        f"{_EXPORT_LINE_SCHEMA}, id_corso string, titolo_corso string, anno_immatricolazione string, "
        f"dipartimento string, attrs {PAIRS_TYPE}, programma_disponibile boolean, "
        "corso_descrizione string"
    ),
    "teaching_exports": (
        f"{_EXPORT_LINE_SCHEMA}, id_insegnamento string, id_corso string, title string, cfu string, "
        f"source_url string, {_FIELDS_SCHEMA}, error string"
    ),
    "course_csv_files": "file_id bigint, site_id bigint, file_name string, csv_text string",
    "marker_log": f"log_id bigint, seq bigint, kind string, val string, cells {PAIRS_TYPE}",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, before expensive per-row work.

    Large tables already have enough input splits and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def read_captures(
    spark: SparkSession, data_dir: str, table_name: str = "catalog_pages"
) -> DataFrame:
    """Read a crawl's captured pages, tagged with their source table and partitioned for parsing."""
    metadata = {ORIGIN: f"{data_dir}/{table_name}.parquet"}
    return ensure_min_partitions(
        read_table(spark, data_dir, table_name).withMetadata("html", metadata)
    )


def read_crawl(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read a crawl's seed sites and captured pages."""
    return read_table(spark, data_dir, "catalog_sites"), read_captures(spark, data_dir)
