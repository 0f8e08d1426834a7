"""Look up captures by URL and compare pages by digest without scanning all of the HTML."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aulario.operators.dedupe import latest
from aulario.operators.joins import (
    broadcast_join_if_small,
    apply_bloom_filter,
    disable_broadcast,
)
from aulario.sources.files import strip_scheme_and_host
from aulario.sources.folders import materialize, materialize_and_count, get_store_folder
from aulario.sources.outputs import DIGEST_COLUMN, BucketedTable, Table
from aulario.sources.tables import CAPTURE_ORDER, ORIGIN, SCHEMAS, ensure_min_partitions


def _file_id(path: Column, size_col: str, modified_col: str) -> Column:
    """Hash a file's path, size and modification time, so that a rewritten file gets a new id."""
    return F.xxhash64(strip_scheme_and_host(path), size_col, modified_col).alias("file")


def _source_file_id() -> Column:
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    return _file_id(path, "_metadata.file_size", "_metadata.file_modification_time")


def filter_by_files(scan: DataFrame, files: DataFrame) -> DataFrame:
    """Filter a scan to the ids in the ``file`` column of ``files``; no other file is opened."""
    # Collecting one id per file is safe: the driver already holds the full file listing.
    file_ids_sql = ", ".join(
        f"{row.file}L" for row in files.select("file").distinct().collect()
    )
    with_file_id = scan.withColumn("_file", _source_file_id())
    return with_file_id.filter(
        f"_file IN ({file_ids_sql})" if file_ids_sql else "false"
    ).drop("_file")


def markup_digest() -> Column:
    """Return the binary SHA-256 of ``html``, or empty bytes if it is null."""
    return F.unhex(F.coalesce(F.sha2("html", 256), F.lit("")))


@dataclass(frozen=True)
class CaptureFiles:
    """A Parquet file or folder of captured pages."""

    spark: SparkSession
    path: str

    @classmethod
    def of_crawl(cls, spark: SparkSession, data_dir: str) -> "CaptureFiles":
        """Return the files of the ``catalog_pages`` table in ``data_dir``."""
        return cls(spark, f"{data_dir}/catalog_pages.parquet")

    @classmethod
    def behind(cls, captures: DataFrame) -> "CaptureFiles | None":
        """Return the source files if every capture traces to a file row with unmodified HTML."""
        if not (path := captures.schema["html"].metadata.get(ORIGIN)):
            return None
        try:
            captures.select("_metadata")
        except AnalysisException:  # file metadata is unavailable, e.g. after a union
            return None
        return cls(captures.sparkSession, path)

    def _scan(self) -> DataFrame:
        captures = self.spark.read.schema(SCHEMAS["catalog_pages"]).parquet(self.path)
        return captures.select("*", _source_file_id())

    def _listing(self) -> DataFrame:
        files = self.spark.read.load(self.path, "binaryFile")
        file_ids = files.select(_file_id(F.col("path"), "length", "modificationTime"))
        return materialize(
            file_ids.coalesce(self.spark.sparkContext.defaultParallelism), "files"
        )

    def _catch_up(
        self, manifest_path: str, ingest: Callable[[DataFrame], object]
    ) -> DataFrame:
        """Ingest the files missing from the manifest, record them, and return all current file ids.

        Ingestion is at-least-once: a failure before the files are recorded replays the same rows.
        """
        current_files = self._listing()
        manifest = Table.like(current_files, manifest_path)
        new_files, n_new = materialize_and_count(
            manifest.lacking(current_files, ["file"]), "files"
        )
        if n_new:
            ingest(filter_by_files(self._scan(), new_files))
            manifest.append(new_files)
        return current_files

    def with_digests(self, captures: DataFrame) -> DataFrame:
        """Add ``_file`` to captures read from these files and replace ``html`` with ``_markup``.

        ``_markup`` is the ``markup_digest``, cached per file and row in the session's store. HTML
        is read only from files that are not yet indexed. The result may contain duplicate rows.
        """
        store = get_store_folder(self.spark)
        row_id = F.struct(_source_file_id(), "_metadata.row_index")
        index_cols = row_id.alias("_place"), markup_digest().alias("_markup")
        index = BucketedTable.like(
            self._scan().select(*index_cols), f"{store}/digests", key=["_place"]
        )
        self._catch_up(
            f"{store}/digested_files", lambda df: index.append(df.select(*index_cols))
        )
        keyed = index.digested(captures.withColumn("_place", row_id).drop("html"))
        joined = keyed.join(
            disable_broadcast(index.scan().select(DIGEST_COLUMN, "_markup")),
            DIGEST_COLUMN,
            "left",
        )
        missing_digest_error = F.raise_error(
            F.lit(f"files in {self.path} changed while they were read")
        )
        return joined.withColumns(
            {
                "_file": F.col("_place.file"),
                "_markup": F.coalesce("_markup", missing_digest_error),
            }
        ).drop(DIGEST_COLUMN, "_place")

    def _indexed(self, urls: DataFrame, store: str) -> DataFrame:
        """Index any new files, then return the ``file`` that holds each URL's current capture."""

        def build_index_entries(df: DataFrame) -> DataFrame:
            fetched = df.filter("html IS NOT NULL").select(
                "url", "file", *CAPTURE_ORDER
            )
            return latest(fetched, ["url", "file"], CAPTURE_ORDER)

        index = BucketedTable.like(
            build_index_entries(self._scan()), f"{store}/page_files", key=["url"]
        )
        current_files = self._catch_up(
            f"{store}/indexed_files", lambda df: index.append(build_index_entries(df))
        )
        matches = broadcast_join_if_small(
            index.matching(urls), current_files, ["file"], ["url"]
        )
        return latest(matches, ["url"], CAPTURE_ORDER)

    def with_current(self, urls: DataFrame) -> DataFrame:
        """Return a small superset of the current captures of ``urls``, partitioned for parsing.

        HTML is read only from the files that contain those URLs. If the session has a store, its
        index locates them and no other file is opened; otherwise the ``url`` column is scanned.
        """
        scan = self._scan()
        store = get_store_folder(self.spark)
        if len(scan.inputFiles()) > 1:
            candidate_files = (
                self._indexed(urls, store)
                if store
                else apply_bloom_filter(scan, urls, "url")
            )
            scan = filter_by_files(scan, candidate_files)
        return apply_bloom_filter(ensure_min_partitions(scan.drop("file")), urls, "url")


def prefilter_captures_by_url(
    captures: DataFrame | CaptureFiles, urls: DataFrame
) -> DataFrame:
    """Prefilter with ``CaptureFiles.with_current`` or a Bloom filter; false positives may remain."""
    if isinstance(captures, CaptureFiles):
        return captures.with_current(urls)
    return apply_bloom_filter(captures, urls, "url")
