"""Test token files against the tokenizer and a standard Zstandard reader.

Test texts and file corruption are synthetic."""

import io
import os
import struct
import zlib
from itertools import accumulate, combinations

import numpy as np
import pytest
import xxhash
import zstandard
from tokenizers import Tokenizer

from aulario.llm import queries
from aulario.llm.shards import CorruptShardError, ShardLayout, ShardReader, write_shard
from aulario.llm.token_files import (
    find_corruption,
    read_token_files,
    read_token_spans,
    write_token_files,
)
from aulario.llm.tokens import WordEncoder
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import assert_same_rows, read_rows

SMALL_LAYOUT = ShardLayout(id_bytes=2, frame_tokens=64, shard_bytes=2000)
STORED_DOCS = [
    (None, [9]),
    (3, range(200)),
    (5, [7, 7]),
    (5, [8]),
    (2**62, range(300, 400)),
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def expected(tokenizer_path):
    """Return a function that builds the expected read output for documents in the given order."""
    tokenizer = Tokenizer.from_file(tokenizer_path)

    def build_rows(docs):
        encoded = [
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            for _, text in docs
        ]
        starts = accumulate(map(len, encoded), initial=0)
        return [
            (doc[0], start, len(ids), struct.pack(f"<{len(ids)}I", *ids))
            for doc, start, ids in zip(docs, starts, encoded)
        ]

    return build_rows


@pytest.fixture
def write(spark, tokenizer_path, tmp_path):
    def write_rows(rows, layout=SMALL_LAYOUT):
        docs_df = with_clashing_columns(documents(spark, rows))
        return write_token_files(
            docs_df, WordEncoder(tokenizer_path), str(tmp_path), 1, layout
        )

    return write_rows


def shard_bytes():
    file = io.BytesIO()
    write_shard(
        file, ((doc_id, np.array(ids)) for doc_id, ids in STORED_DOCS), SMALL_LAYOUT
    )
    return file.getvalue()


def read_all(data):
    reader = ShardReader(io.BytesIO(data))
    return [
        (*metadata, ids.tolist())
        for *metadata, ids in reader.documents(range(len(reader)))
    ]


def test_shard_follows_zstd_seekable_format():
    data = shard_bytes()
    n_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
    seek_table = data[-9 - 12 * n_frames : -9]
    assert (descriptor, magic) == (0x80, 0x8F92EAB1)
    offset, payloads = 0, []
    for compressed_size, size, checksum in struct.iter_unpack("<III", seek_table):
        payload = (
            zstandard.decompress(data[offset : offset + compressed_size])
            if size
            else b""
        )
        assert (len(payload), xxhash.xxh64_intdigest(payload) % 2**32) == (
            size,
            checksum,
        )
        offset, payloads = offset + compressed_size, [*payloads, payload]
    assert struct.unpack_from("<II", data, offset) == (0x184D2A5E, len(seek_table) + 9)
    assert [len(payload) // 2 for payload in payloads] == [
        1,
        64,
        64,
        64,
        8,
        2,
        1,
        64,
        36,
        0,
    ]


def test_reader_fetches_only_frames_of_requested_document():
    class RecordingBytesIO(io.BytesIO):
        fetched = b""

        def read(self, size):
            self.fetched += (data := super().read(size))
            return data

    file = RecordingBytesIO(shard_bytes())
    reader, file.fetched = ShardReader(file), b""
    actual = [
        (start, ids.tolist()) for _, start, ids in reader.documents(reader.places_of(5))
    ]
    assert actual == [(201, [7, 7]), (203, [8])]
    stream = zstandard.ZstdDecompressor().stream_reader(
        file.fetched, read_across_frames=True
    )
    assert stream.read() == struct.pack("<3H", 7, 7, 8)
    assert not list(reader.documents(reader.places_of(4)))


def test_span_reads_only_overlapping_frames_of_long_document():
    data = shard_bytes()
    tokens = [token for _, ids in STORED_DOCS for token in ids]
    reader = ShardReader(io.BytesIO(data))
    for start, stop in combinations([0, 1, 2, 64, 65, 66, 201, 204, len(tokens)], 2):
        assert reader.tokens(start, stop).tolist() == tokens[start:stop]
    with pytest.raises(IndexError):
        reader.tokens(0, len(tokens) + 1)

    reader = ShardReader(io.BytesIO(data.replace(zstandard.FRAME_HEADER, bytes(4), 2)))
    assert reader.tokens(65, 202).tolist() == tokens[65:202]
    with pytest.raises(CorruptShardError, match="frame 1"):
        reader.tokens(64, 66)


def test_bit_flips_and_truncation_never_return_wrong_ids():
    data = shard_bytes()
    intact, n_detected = read_all(data), 0
    for i in range(len(data)):
        with pytest.raises(CorruptShardError):
            read_all(data[:i])
        try:
            assert (
                read_all(data[:i] + bytes([data[i] ^ 1 << i % 8]) + data[i + 1 :])
                == intact
            )
        except CorruptShardError:
            n_detected += 1
    assert n_detected > 0.95 * len(data)


def test_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="does not fit"):
        write_shard(io.BytesIO(), [(0, np.array([2**16]))], SMALL_LAYOUT)


@pytest.mark.parametrize("layout", [SMALL_LAYOUT, ShardLayout(shard_documents=7)])
def test_round_trip_sorts_by_doc_id(spark, unmerged, write, expected, tmp_path, layout):
    edge_cases = [
        None,
        "",
        " \n",
        "É <|endoftext|> \N{GRINNING FACE}\x00",
        prose("long", 60_000),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "least"),
        *enumerate(edge_cases),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [(10 + 3 * n, prose(n, n)) for n in range(60)]
    manifest_df = write(rows[::-1], layout)
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected(rows))

    files = sorted(tmp_path.glob("*.zst"))
    assert [path.name for path in files] == [
        row.file for row in manifest_df.sort("shard").collect()
    ]
    assert len(files) > 4
    compressed = b"".join(path.read_bytes() for path in files)
    payload = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    ids = np.frombuffer(payload, f"<u{layout.id_bytes}").astype("<u4")
    assert ids.tobytes() == b"".join(row[3] for row in expected(rows))


def test_lookup_by_id_skips_unrelated_files_and_frames(
    spark, unmerged, write, expected, tmp_path
):
    rows = sorted(
        [(n, prose(n, 30)) for n in range(0, 80, 2)] + [(41, prose("copy", 200))] * 9
    )
    manifest = write(rows).collect()
    ids = [2, 2, 41, 78, 3, None, -5, 1000]
    assert sum(shard.first_id <= 41 <= shard.last_id for shard in manifest) > 1
    unused = [
        s
        for s in manifest
        if not any(s.first_id <= n <= s.last_id for n in (2, 3, 41, 78))
    ]
    assert unused
    for shard in unused:
        (tmp_path / shard.file).write_bytes(b"")
    first_file = min(tmp_path.glob("*.zst"))
    first_file.write_bytes(bytes(12) + first_file.read_bytes()[12:])

    def read_by_ids(*doc_ids):
        ids_df = spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id int")
        return read_token_files(spark, str(tmp_path), ids_df).collect()

    assert_same_rows(
        read_by_ids(*ids), [row for row in expected(rows) if row[0] in ids]
    )
    with pytest.raises(Exception, match=f"{first_file.name}: frame 0"):
        read_by_ids(0)


def test_spans_match_slices_of_corpus_token_stream(
    spark, unmerged, write, expected, tmp_path
):
    rows = [
        (0, None),
        (1, prose("long", 3000)),
        *((n, prose(n, 30)) for n in range(2, 80)),
    ]
    assert write(rows).count() > 3
    stream = b"".join(row[3] for row in expected(rows))
    n_tokens = len(stream) // 4
    spans = {(start, 257) for start in range(0, n_tokens, 100)} | {
        (0, n_tokens),
        (n_tokens - 1, 2**63 - 1),
    }
    invalid_spans = [(n_tokens, 1), (-1, 5), (3, 0), (3, -2), (None, 1), (1, None)]
    spans_df = spark.createDataFrame(
        [*spans, *spans, *invalid_spans], "start long, length long"
    )
    result_df = read_token_spans(
        spark, str(tmp_path), spans_df.selectExpr("*", "0 AS ids", "0 AS block")
    )
    assert_same_rows(
        result_df,
        [(start, n, stream[4 * start : 4 * (start + n)]) for start, n in spans],
    )


def test_reports_all_corruption_in_one_pass(spark, unmerged, write, expected, tmp_path):
    rows = [(n, prose(n, 30)) for n in range(80)]
    flipped, truncated, missing, replaced, *_, last = (
        write(rows).sort("shard").collect()
    )
    assert find_corruption(spark, str(tmp_path)).isEmpty()

    data = bytearray((tmp_path / flipped.file).read_bytes())
    for frame_offset in (0, data.rindex(zstandard.FRAME_HEADER)):
        data[frame_offset] ^= 1
    (tmp_path / flipped.file).write_bytes(data)
    (tmp_path / truncated.file).write_bytes(
        (tmp_path / truncated.file).read_bytes()[:-1]
    )
    (tmp_path / missing.file).unlink()
    (tmp_path / replaced.file).write_bytes((tmp_path / last.file).read_bytes())

    corrupt_docs = [
        expected(rows)[doc_id] for doc_id in (flipped.first_id, flipped.last_id)
    ]
    faults = [
        (flipped.file, doc_id, 1, start, n_tokens)
        for doc_id, start, n_tokens, _ in corrupt_docs
    ]
    faults += [
        (s.file, None, s.n_docs, s.start, s.n_tokens)
        for s in (truncated, missing, replaced)
    ]
    assert_same_rows(find_corruption(spark, str(tmp_path)).drop("fault"), faults)
    ids_df = spark.createDataFrame([(replaced.first_id,)], "doc_id long")
    with pytest.raises(Exception, match="not the one that the manifest describes"):
        read_token_files(spark, str(tmp_path), ids_df).collect()


def test_duplicate_rows_are_spread_across_partitions(unmerged, write):
    manifest = write([(1, "same")] * 400, ShardLayout()).collect()
    assert (
        sum(row.n_docs for row in manifest)
        == 400
        > 2 * max(row.n_docs for row in manifest)
    )


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, write, tmp_path):
    assert write([]).isEmpty() and read_token_files(spark, str(tmp_path)).isEmpty()
    assert find_corruption(spark, str(tmp_path)).isEmpty()
    assert read_token_spans(
        spark, str(tmp_path), spark.sql("SELECT 0 start, 9 length")
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write([(1, "more")])


def test_stored_sample_data_matches_tokenizer_output(spark, sample_dir, expected):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    result_df = queries.stored_token_ids(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_same_rows(
        result_df, [(*row[:3], zlib.crc32(row[3])) for row in expected(rows)]
    )
