"""Write a corpus as compressed shards of token ids, and read back arbitrary documents or spans.

A folder contains ``.zst`` files (see ``shards``), whose names sort in document order, and the
Parquet table ``manifest``, which is written last. See ``storage`` for the supported locations.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aulario.llm.batches import decoded, cache_per_worker, slice_batches, encode_utf8
from aulario.llm.shards import CorruptShardError, ShardLayout, ShardReader, write_shard
from aulario.llm.storage import new_file, open_file, part_file_name
from aulario.llm.streams import to_record_batches, map_ordered_groups
from aulario.llm.tokens import ID_DTYPE, Encoder
from aulario.operators.joins import broadcast_join_if_small
from aulario.operators.ordered import running_sum, with_running_aggregates
from aulario.session import get_shuffle_partitions
from aulario.sources.folders import children, qualify_path, materialize

_SHARD_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_docs bigint, n_tokens bigint"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_SEGMENT_SCHEMA = "start bigint, length bigint, first bigint, ids binary"
_CORRUPTION_SCHEMA = "file string, doc_id bigint, n_docs bigint, start bigint, n_tokens bigint, fault string"
_SUMMARY_COLUMNS = ("first_id", "last_id", "n_docs", "n_tokens")


def _with_running_totals(df: DataFrame, order: list[str], **amounts) -> DataFrame:
    sums = {name: running_sum(amount.cast("long")) for name, amount in amounts.items()}
    return with_running_aggregates(
        df.withColumn("all", F.lit(0)), ["all"], order, **sums
    ).drop("all")


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    end_id: int,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write each row's token ids, followed by ``end_id``, to a new folder in ``doc_id`` order.

    Returns the manifest, with one row per ``file``: its ``shard`` index, ``first_id``, ``last_id``,
    ``n_docs``, ``n_tokens`` and ``start`` (the total token count of all preceding files).

    Texts are shuffled once, then tokenized and written as a stream. Writes are atomic and
    idempotent: a file gets its final name only when complete, and a retried task writes the same
    bytes under the same name.

    A null or empty text produces only ``end_id``, and a very long text spans several frames. Every
    row is a document: null ids sort first, and duplicate ids are ordered by a hash of the text.
    Other columns are ignored. Empty input produces an empty manifest and no shard files.
    """
    spark = docs.sparkSession
    if children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder, get_encoder = qualify_path(spark, folder), cache_per_worker(spark, encoder)
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            doc_ids, texts = batch.to_pydict().values()
            for doc_id, ids in zip(
                doc_ids, get_encoder().encode(list(map(decoded, texts)))
            ):
                yield doc_id, np.append(ids, ID_DTYPE.type(end_id))

    def write_shards(documents: Iterator[tuple]) -> Iterator[tuple]:
        for file_index, first_doc in enumerate(documents):
            with new_file(folder, name := part_file_name(file_index, ".zst")) as file:
                summary = write_shard(file, chain([first_doc], documents), layout)
            yield name, *summary
        pa.default_memory_pool().release_unused()

    # Include the input partition id in the range key so that even duplicate rows are spread out.
    tiebreakers = F.xxhash64("text").alias("hash"), F.spark_partition_id().alias(
        "origin"
    )
    shards = (
        docs.select(F.col("doc_id").cast("long"), encode_utf8("text").alias("text"))
        .select("*", *tiebreakers)
        .repartitionByRange("doc_id", "hash", "origin")
        .sortWithinPartitions("doc_id", "hash", "text")
        .select("doc_id", "text")
        .mapInArrow(
            lambda batches: to_record_batches(
                write_shards(encode_documents(batches)), schema
            ),
            _SHARD_SCHEMA,
        )
    )
    totals = _with_running_totals(
        materialize(shards, "shards"), ["file"], nth=F.lit(1), end=F.col("n_tokens")
    )
    manifest = totals.selectExpr(
        "nth - 1 AS shard", *shards.columns, "end - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of a fully written folder, as returned by ``write_token_files``."""
    return spark.read.schema(f"shard bigint, {_SHARD_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def _assign_ids_to_shards(manifest: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Pair each requested ``doc_id`` with every ``shard`` whose id range contains it.

    Uses a sweep line: ids and range boundaries are sorted together, and an id belongs to the
    shards whose ranges have opened but not yet closed at that point.
    """
    ids = requested_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    events = (
        ids.selectExpr("doc_id", "1 AS event", "0L AS shard")
        .union(manifest.selectExpr("first_id", "0", "shard"))
        .union(manifest.selectExpr("last_id", "2", "shard"))
    )
    boundary_flags = {"opened": F.col("event") == 0, "closed": F.col("event") == 2}
    return (
        _with_running_totals(events, events.columns, **boundary_flags)
        .where("event = 1 AND closed < opened")
        .selectExpr("doc_id", "explode(sequence(closed, opened - 1)) AS shard")
    )


@contextmanager
def _open_shard(folder: str, shard: dict) -> Iterator[ShardReader]:
    """Open a shard and check it against the manifest, since a valid file may be the wrong one."""
    with open_file(f"{folder}/{shard['file']}") as file:
        reader = ShardReader(file)
        if reader.summary() != tuple(shard[name] for name in _SUMMARY_COLUMNS):
            raise CorruptShardError(
                "the file is not the one that the manifest describes"
            )
        yield reader


@contextmanager
def _shard_error_context(folder: str, shard: dict) -> Iterator[None]:
    try:
        yield
    except CorruptShardError as error:
        raise CorruptShardError(f"{folder}/{shard['file']}: {error}") from error


def _map_shards(
    requests: DataFrame, order: list[str], read_fn: Callable, schema: str
) -> DataFrame:
    by_shard = requests.select(
        F.struct("file", "start", *_SUMMARY_COLUMNS).alias("shard"), *order
    )
    num_partitions = get_shuffle_partitions(requests.sparkSession)
    return map_ordered_groups(by_shard, order, read_fn, schema, num_partitions)


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``requested_ids``.

    Returns ``doc_id``, ``start`` (the total token count of all preceding stored documents),
    ``n_tokens`` and ``ids`` (little-endian uint32). Only files whose id range contains a requested
    id are opened, and only the frames of requested documents are fetched and decompressed. A
    checksum mismatch fails the job, reporting the file and frame number. A file that does not match
    the manifest also fails the job.

    Null and unknown ids are ignored, and repeated ids are deduplicated.
    """
    folder, manifest = qualify_path(spark, folder), read_manifest(spark, folder)
    if requested_ids is None:
        requests = manifest.withColumn("doc_id", F.lit(None).cast("long"))
    else:
        requests = _assign_ids_to_shards(manifest, requested_ids).join(
            manifest, "shard"
        )

    def read_documents(shard: dict, shard_requests: Iterator[tuple]) -> Iterator[tuple]:
        with _shard_error_context(folder, shard), _open_shard(folder, shard) as reader:
            for (requested_id,) in shard_requests:
                indices = (
                    range(len(reader))
                    if requested_id is None
                    else reader.places_of(requested_id)
                )
                for doc_id, start, ids in reader.documents(indices):
                    yield doc_id, shard["start"] + start, len(ids), ids.astype(
                        ID_DTYPE
                    ).tobytes()

    return _map_shards(requests, ["doc_id"], read_documents, _DOCUMENT_SCHEMA)


def _split_spans_by_shard(manifest: DataFrame, spans: DataFrame) -> DataFrame:
    """Split each ``span`` into segments from ``first`` to ``stop``, each within a single file.

    Spans and files are bucketed into blocks of the average file length, which turns the range join
    into an equi-join.
    """
    total_tokens, n_files = manifest.agg(
        F.zeroifnull(F.sum("n_tokens")), F.count("*")
    ).first()
    block_size = total_tokens // max(n_files, 1) + 1

    def explode_blocks(df: DataFrame, start: str, stop: str) -> DataFrame:
        blocks = f"sequence({start} DIV {block_size}, ({stop} - 1) DIV {block_size})"
        return df.withColumn("block", F.explode(F.expr(blocks)))

    valid_spans = (
        spans.selectExpr("bigint(start) AS start", "bigint(length) AS length")
        .where(f"start >= 0 AND start < {total_tokens} AND length > 0")
        .distinct()
        .selectExpr(
            "start AS span",
            "length",
            f"start + least(length, {total_tokens} - start) AS end",
        )
    )
    file_blocks = explode_blocks(manifest, "start", "start + n_tokens")
    joined = broadcast_join_if_small(
        explode_blocks(valid_spans, "span", "end"),
        file_blocks,
        ["block"],
        ["span", "length"],
    )
    return joined.selectExpr(
        "*",
        f"greatest(span, start, block * {block_size}) AS first",
        f"least(end, start + n_tokens, (block + 1) * {block_size}) AS stop",
    ).where("first < stop")


def read_token_spans(spark: SparkSession, folder: str, spans: DataFrame) -> DataFrame:
    """Read spans, such as a batch's windows, treating the corpus as one contiguous token sequence.

    Returns each ``start`` and ``length`` in ``spans`` with its ``ids`` (little-endian uint32). A
    span may cross document and file boundaries, but must fit in one row. Only the frames it
    overlaps are fetched and verified, regardless of document length.

    A span that runs past the end of the corpus is truncated. Spans that start outside the corpus,
    are empty or contain a null are dropped, and repeated spans are deduplicated. Other columns are
    ignored.
    """
    folder = qualify_path(spark, folder)
    requests = _split_spans_by_shard(read_manifest(spark, folder), spans)

    def read_segments(shard: dict, shard_requests: Iterator[tuple]) -> Iterator[tuple]:
        with _shard_error_context(folder, shard), _open_shard(folder, shard) as reader:
            for first, stop, *span in shard_requests:
                ids = reader.tokens(first - shard["start"], stop - shard["start"])
                yield *span, first, ids.astype(ID_DTYPE).tobytes()

    segments = _map_shards(
        requests, ["first", "stop", "span", "length"], read_segments, _SEGMENT_SCHEMA
    )
    concatenated_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY first)")
    return segments.groupBy("start", "length").agg(concatenated_ids.alias("ids"))


def find_corruption(spark: SparkSession, folder: str) -> DataFrame:
    """Verify every frame of every file and report unreadable data; return no rows if all is intact.

    Each row gives the ``file``, the ``fault`` and the lost range of ``n_tokens`` from ``start``. A
    corrupt frame affects only its own ``doc_id``. A file that is missing, truncated, replaced or
    has a corrupt seek table produces one row for all its ``n_docs``, with a null ``doc_id``.
    """
    folder = qualify_path(spark, folder)

    def verify_shard(shard: dict, _: Iterator[tuple]) -> Iterator[tuple]:
        file_fields = (
            shard["file"],
            None,
            shard["n_docs"],
            shard["start"],
            shard["n_tokens"],
        )
        try:
            with _open_shard(folder, shard) as reader:
                for doc_id, start, n_tokens, fault in reader.damaged_documents():
                    yield shard["file"], doc_id, 1, shard[
                        "start"
                    ] + start, n_tokens, fault
        except FileNotFoundError:
            yield *file_fields, "the file is missing"
        except CorruptShardError as error:
            yield *file_fields, str(error)

    return _map_shards(
        read_manifest(spark, folder), [], verify_shard, _CORRUPTION_SCHEMA
    )
