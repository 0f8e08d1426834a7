"""File system helpers for shared storage, and scratch space for intermediate tables."""

import io
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STORE_SETTING = "spark.aulario.store"

# Writes a DataFrame to shared storage and returns a DataFrame that reads it back.
MaterializeFn = Callable[[DataFrame], DataFrame]


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether a folder exists at the path."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components, counted from the file system root."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a folder, or return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder, or 0 if it does not exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return 0
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file unless the path already exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.createNewFile(hadoop_path)


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename the files in a folder that end in ``old_suffix`` to end in ``new_suffix``."""
    file_system, hadoop_path = _resolve_filesystem(spark, folder)
    for name in children(spark, folder):
        if name.endswith(old_suffix):
            src_and_dst = (
                hadoop_path.suffix(f"/{n}")
                for n in (name, name.removesuffix(old_suffix) + new_suffix)
            )
            if not file_system.rename(*src_and_dst):
                raise OSError(f"cannot rename {name} in {folder}")


def write_empty_file(spark: SparkSession, schema: StructType, path: str) -> None:
    """Write an empty Parquet file with the given schema unless the path already exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        pq.write_table(to_arrow_schema(schema).empty_table(), buffer := io.BytesIO())
        with closing(file_system.create(hadoop_path, False)) as file:
            file.write(buffer.getvalue())


def get_store_folder(spark: SparkSession) -> str | None:
    """Return the folder that caches parsed facts and the capture file index across jobs, if set."""
    return spark.conf.get(STORE_SETTING, None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, removed when the application ends.

    A local session that lacks this setting uses its warehouse folder.
    """
    path = f"{_get_checkpoint_root(spark)}/aulario-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def count_during_write(
    rows: DataFrame, write_fn: Callable[[DataFrameWriter], None]
) -> int:
    """Write rows and return the row count without a second pass."""
    observation = Observation()
    write_fn(rows.observe(observation, F.count("*").alias("rows")).write)
    return observation.get["rows"]


def append_and_count(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> int:
    """Append rows to a folder and return the number of rows written."""
    return count_during_write(
        rows, lambda writer: writer.save(path, file_format, "append", **options)
    )


def materialize_and_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    path = create_scratch_folder(rows.sparkSession, purpose)
    count = append_and_count(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), count


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a scratch table on shared storage and return a DataFrame that reads it.

    The rows are computed once and survive executor loss. Downstream reads benefit from column
    pruning, and Spark chooses join strategies from the table's actual size.
    """
    return _read_back(rows, create_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def staged_by(rows: DataFrame, column: str, purpose: str) -> Iterator[DataFrame]:
    """Materialize rows for one ``with`` block, partitioned by ``column`` for partition pruning."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, purpose)
    try:
        rows.write.parquet(folder, mode="append", partitionBy=column)
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        file_system, hadoop_path = _resolve_filesystem(spark, folder)
        file_system.delete(hadoop_path, True)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function like ``materialize`` whose tables are deleted when the ``with`` block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield lambda rows: _read_back(rows, f"{folder}/{uuid.uuid4().hex}")
    finally:
        file_system, hadoop_path = _resolve_filesystem(spark, folder)
        file_system.delete(hadoop_path, True)
