"""Streaming reader and writer for WARC files (ISO 28500). Each file is handled by a single task."""

import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aulario.llm.batches import slice_batches
from aulario.llm.storage import new_file, open_file, part_file_name
from aulario.llm.streams import to_record_batches
from aulario.session import get_shuffle_partitions
from aulario.sources.folders import children, depth, qualify_path, touch

_CRLF = "\r\n"
_RECORD_END = _CRLF * 2
_RECORD_END_BYTES = _RECORD_END.encode()
_UUID_GROUPS = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Magic bytes that start an uncompressed record or a gzip member.
_OPENING = re.compile(rb"(WARC/1\.\d\r\n)|\x1f\x8b\x08")
_MAX_OPENING = 10
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,18})", re.IGNORECASE
)
_STEP, _AHEAD = 2**14, 2**22


def _build_resource_record(url: Column, html: Column, captured_at: str) -> Column:
    digest = F.sha2(html, 256)
    unique_key = F.concat_ws(
        " ", F.lit(captured_at), F.monotonically_increasing_id(), url, digest
    )
    uuid = F.regexp_replace(F.md5(unique_key), _UUID_GROUPS, "$1-$2-3$3-8$4-$5")
    header_lines = (
        "WARC/1.1",
        "WARC-Type: resource",
        "WARC-Record-ID: <urn:uuid:%s>",
        "WARC-Date: %s",
        "WARC-Target-URI: %s",
        "WARC-Block-Digest: sha256:%s",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %s",
    )
    values = uuid, F.lit(captured_at), url, digest, F.octet_length(html)
    header = F.format_string(_CRLF.join(header_lines) + _RECORD_END, *values)
    return F.concat(header, html, F.lit(_RECORD_END)).cast("binary")


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: str,
    records_per_file: int = 50_000,
    compress: bool = False,
) -> None:
    """Write each row's ``url`` and ``html`` as a resource record to a new folder of part files.

    ``captured_at`` is a UTC timestamp such as ``2024-01-31T12:00:00Z``. With ``compress``, each
    record is a separate gzip member. Null HTML is written as empty, a null URL becomes
    ``about:blank``, and control characters are stripped from URLs. Each page is one record
    regardless of length, and duplicate rows get distinct record ids. Other columns are ignored.
    Empty input produces no part files.
    """
    spark = pages.sparkSession
    if children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    folder, suffix = qualify_path(spark, folder), ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in slice_batches(batches)
            for record in batch["record"].to_pylist()
        )
        for file_index, first_record in enumerate(records):
            with new_file(folder, name := part_file_name(file_index, suffix)) as file:
                for record in chain(
                    [first_record], islice(records, records_per_file - 1)
                ):
                    file.write(
                        zlib.compress(record, wbits=_GZIP_WBITS) if compress else record
                    )
            yield pa.record_batch({"file": [name]})

    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\p{Cntrl}", "")
    clean_pages = pages.select(url, F.coalesce("html", F.lit(""))).toDF("url", "html")
    records = clean_pages.select(
        _build_resource_record(*map(F.col, clean_pages.columns), captured_at).alias(
            "record"
        )
    )
    records.mapInArrow(write_partition, "file string").write.format("noop").mode(
        "append"
    ).save()
    touch(spark, f"{folder}/_SUCCESS")


class _RecordScanner:
    """Scans a file record by record, using a read-ahead buffer of a few megabytes."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._held = b""
        self._held_from = 0

    def _read(self, start: int, length: int) -> bytes:
        end = min(start + length, self._size)
        if (
            start < end
            and not self._held_from <= start <= end <= self._held_from + len(self._held)
        ):
            self._held_from, self._held = start, self._file.read_at(
                end - start + _AHEAD, start
            )
        return self._held[start - self._held_from : end - self._held_from]

    def _plain(self, start: int) -> tuple[int, bytes] | None:
        length = _STEP
        while (
            _RECORD_END_BYTES not in (lookahead := self._read(start, length))
            and length < _AHEAD
        ):
            length *= 4
        header, blank_line, _ = lookahead.partition(_RECORD_END_BYTES)
        if not (
            blank_line and (length_match := _CONTENT_LENGTH_PATTERN.search(header))
        ):
            return None
        end = start + len(header) + int(length_match[1]) + 2 * len(_RECORD_END_BYTES)
        is_terminated = (
            self._read(end - len(_RECORD_END_BYTES), len(_RECORD_END_BYTES))
            == _RECORD_END_BYTES
        )
        return (end, self._read(start, end - start)) if is_terminated else None

    def _member(self, start: int) -> tuple[int, bytes] | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        while not decompressor.eof and (compressed := self._read(start, _STEP)):
            start += len(compressed)
            try:
                chunks.append(decompressor.decompress(compressed))
            except zlib.error:
                return None
        return (
            (start - len(decompressor.unused_data), b"".join(chunks))
            if decompressor.eof
            else None
        )

    def _record_at(self, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and bytes of the complete record at ``start``, or None."""
        if magic_match := _OPENING.match(self._read(start, _MAX_OPENING)):
            return self._plain(start) if magic_match[1] else self._member(start)
        return None

    def _next_record(self, start: int) -> int:
        for chunk_start in range(start, self._size, _STEP):
            for magic_match in _OPENING.finditer(
                self._read(chunk_start, _STEP + _MAX_OPENING)
            ):
                if self._record_at(chunk_start + magic_match.start()):
                    return chunk_start + magic_match.start()
        return self._size

    def stretches(self) -> Iterator[tuple[int, int, bytes, bytes | None]]:
        """Yield (offset, length, SHA-256, record) per stored byte range; record is None if corrupt."""
        start = 0
        while start < self._size:
            end, record = self._record_at(start) or (self._next_record(start), None)
            digest = hashlib.sha256()
            for offset in range(start, end, _AHEAD):
                digest.update(self._read(offset, min(_AHEAD, end - offset)))
            yield start, end - start, digest.digest(), record
            start = end


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, with the full ``path`` and the path relative to ``folder`` as ``file``.

    As usual in Spark, names that start with a dot or an underscore are skipped.
    """
    prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{0,{depth(spark, folder)}}}/"
    listing = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    files = listing.select(
        "path", F.regexp_replace("path", prefix_pattern, "").alias("file")
    )
    return files.repartition(get_shuffle_partitions(spark))


def scan_warc(
    spark: SparkSession,
    folder: str,
    row_mapper: Callable[[Iterator], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``row_mapper`` to the byte ranges of each file under a folder, adding a ``file`` column."""
    schema = f"file string, {schema}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(entry["path"]) as file:
                yield from (
                    (entry["file"], *row)
                    for row in row_mapper(_RecordScanner(file).stretches())
                )

    files = list_files(spark, folder)
    return files.mapInArrow(
        lambda batches: to_record_batches(scan_partition(batches), arrow_schema), schema
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``record`` in the WARC files under a folder, uncompressed or gzipped per record.

    ``offset``, ``length`` and the SHA-256 ``digest`` describe the bytes as stored in ``file``.
    Records are delimited by ``Content-Length`` or by their gzip member, regardless of content.
    Only if that fails does the reader scan ahead to the next complete record, emitting the skipped
    byte range as a row with a null ``record``. A file's rows therefore cover all of its bytes,
    however corrupt it is.
    """
    schema = "offset bigint, length bigint, digest binary, record binary"
    return scan_warc(spark, folder, iter, schema)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into ``file``, ``offset``, ``type``, ``url``, ``block`` and ``is_complete``.

    A missing or malformed header field produces null. A record is incomplete if it has no valid
    ``Content-Length`` or its block is shorter than declared.
    """
    # ISO 8859-1 maps each byte to one character, so string positions are byte offsets.
    header = F.substring_index(F.decode("record", "ISO-8859-1"), _RECORD_END, 1)

    def get_header_field(name: str) -> Column:
        value = F.nullif(
            F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
        )
        return F.make_valid_utf8(F.encode(value, "ISO-8859-1").cast("string"))

    content_length = get_header_field("Content-Length").try_cast("int")
    block = F.substring(
        "record", F.length("head") + len(_RECORD_END) + 1, content_length
    )
    return records.select("file", "offset", "record", header.alias("head")).select(
        "file",
        "offset",
        get_header_field("WARC-Type").alias("type"),
        get_header_field("WARC-Target-URI").alias("url"),
        block.alias("block"),
        F.coalesce(F.octet_length(block) == content_length, F.lit(False)).alias(
            "is_complete"
        ),
    )
