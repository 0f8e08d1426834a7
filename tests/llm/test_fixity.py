"""Test WARC I/O and the fixity audit. All pages and corruptions are synthetic."""

import gzip
import hashlib
import re
from itertools import groupby

import pytest

from aulario.llm import fixity
from aulario.llm.fixity import (
    LEAF_SCHEMA,
    audit,
    audit_folders,
    build_trees,
    assign_ranges,
)
from aulario.llm.warc import parse_records, read_warc, write_warc
from tests.llm.support import prose, with_clashing_columns
from tests.support import assert_same_rows

PAGES = [
    (f"https://site.example/é/{n}", prose(n, n, "fr") + "\r\n" * (n % 4))
    for n in range(150)
]
PAGES += [(None, None), ("https://site.example/a\r\nb", "x" * 1_000_000), PAGES[3]]
FORGED_RECORD = (
    "WARC/1.0\r\nWARC-Target-URI: https://forged.example/\r\nContent-Length: 1\r\n\r\nx"
)
PAGES += [("https://site.example/quotes", f"a\r\n\r\n{FORGED_RECORD}\r\n\r\nb")]


@pytest.fixture(scope="module", params=[False, True], ids=["plain", "gzipped"])
def archive(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "warc"
    pages_df = with_clashing_columns(
        spark.createDataFrame(PAGES, "url string, html string")
    )
    write_warc(
        pages_df.coalesce(1),
        str(folder),
        "2024-01-31T12:00:00Z",
        100,
        compress=request.param,
    )
    return folder


def parse_warc_bytes(data):
    """Parse records according to the WARC spec, using each header's Content-Length."""
    offset = 0
    while offset < len(data):
        block_start = data.index(b"\r\n\r\n", offset) + 4
        version, *lines = data[offset : block_start - 4].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block_end = block_start + int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[block_end : block_end + 4] == b"\r\n\r\n"
        yield offset, fields, data[block_start:block_end]
        offset = block_end + 4


def build_merkle_trees(spark, rows, **tree_options):
    """Build Merkle trees from (replica, file, offset, record) rows, using offsets as record ids."""
    leaves = []
    for file_key, file_rows in groupby(rows, lambda row: row[:2]):
        file_rows = sorted(file_rows, key=lambda row: row[2] or 0)
        hashed = (
            (offset, len(record), hashlib.sha256(record).digest(), offset)
            for *_, offset, record in file_rows
        )
        leaves += [(*file_key, *leaf) for leaf in assign_ranges(hashed, **tree_options)]
    leaves_df = spark.createDataFrame(
        leaves[::-1], f"replica string, file string, {LEAF_SCHEMA}"
    )
    return build_trees(with_clashing_columns(leaves_df), **tree_options)


def test_warc_files_conform_to_spec_and_round_trip(spark, archive):
    expected, record_ids = [], set()
    for file in archive.glob("part-*"):
        decompress = gzip.decompress if file.suffix == ".gz" else bytes
        for _, fields, block in parse_warc_bytes(decompress(file.read_bytes())):
            assert (
                fields["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(block).hexdigest()}"
            )
            record_ids.add(
                re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])[0]
            )
            expected.append(
                (file.name, "resource", fields["WARC-Target-URI"], block, True)
            )
    assert sorted(row[3] for row in expected) == sorted(
        (html or "").encode() for _, html in PAGES
    )
    assert len(record_ids) == len(PAGES)
    records_df = read_warc(spark, str(archive))
    assert_same_rows(parse_records(records_df).drop("offset"), expected)
    for name, offset, length, digest, record in records_df.collect():
        stored = (archive / name).read_bytes()[offset : offset + length]
        assert (hashlib.sha256(stored).digest(), decompress(stored)) == (digest, record)


def test_audit_locates_corrupted_bytes(spark, archive, tmp_path):
    (name, data), (other_name, _) = sorted(
        (f.name, f.read_bytes()) for f in archive.glob("part-*")
    )
    locations = read_warc(spark, str(archive)).select("file", "offset").collect()
    offsets = sorted(offset for file, offset in locations if file == name)
    flipped = bytearray(data)
    corrupt_offset = offsets[41] - 30
    flipped[corrupt_offset] ^= 1
    lost_record_findings = ["unreadable", "missing"]
    fake_magic_bytes = b"WARC/1.\x1f\x8b\x08" * 3000
    corruption_cases = {
        "flipped": (
            flipped,
            {40: lost_record_findings if name.endswith(".gz") else ["altered"]},
        ),
        "first byte": (b"?" + data[1:], {0: lost_record_findings}),
        "byte lost": (
            data[:corrupt_offset] + data[corrupt_offset + 1 :],
            {40: lost_record_findings},
        ),
        "cut": (data[: offsets[98] + 50], {98: lost_record_findings, 99: ["missing"]}),
        "record lost": (data[: offsets[7]] + data[offsets[8] :], {7: ["missing"]}),
        "record twice": (data[: offsets[8]] + data[offsets[7] :], {8: ["extra"]}),
        "junk": (
            data[: offsets[3]] + fake_magic_bytes + data[offsets[3] :],
            {3: ["unreadable"]},
        ),
        "turned": (data[offsets[50] :] + data[: offsets[50]], {0: ["reordered"]}),
    }
    expected = [
        ("c", other_name, offset, "missing")
        for file, offset in locations
        if file == other_name
    ]
    for replica in "abc":
        (tmp_path / replica).mkdir()
        (tmp_path / replica / other_name).write_bytes(
            (archive / other_name).read_bytes() * (replica != "c")
        )
    for index, (file, (corrupt_data, findings)) in enumerate(corruption_cases.items()):
        corrupt_replica = "abc"[index % 3]
        for replica in "abc":
            (tmp_path / replica / file).write_bytes(
                corrupt_data if replica == corrupt_replica else data
            )
        expected += [
            (corrupt_replica, file, offsets[n], finding)
            for n in findings
            for finding in findings[n]
        ]
    result_df = audit_folders(
        spark, {replica: str(tmp_path / replica) for replica in "abc"}
    )
    assert_same_rows(result_df.select("replica", "file", "offset", "finding"), expected)


def test_merkle_root_hashes_records_in_offset_order(spark):
    def digest(*parts):
        return hashlib.sha256(b"".join(parts)).digest()

    rows = [("a", "f", offset, bytes([offset])) for offset in (12, 3, 0)]
    root = digest(digest(digest(b"\0"), digest(b"\3")), digest(digest(bytes([12]))))
    assert_same_rows(
        build_merkle_trees(spark, rows, fan_out=2).roots, [("a", "f", root)]
    )


def test_audit_traverses_only_mismatched_subtrees(spark, monkeypatch):
    rows = [
        (r, f, offset, b"same") for r in "abc" for f in "fg" for offset in range(512)
    ]
    rows[77] = ("a", "f", 77, b"rot")
    node_counts = []
    original_disagreements = fixity._disagreements

    def spy_disagreements(nodes, n_replicas):
        node_counts.append(nodes.count())
        return original_disagreements(nodes, n_replicas)

    monkeypatch.setattr(fixity, "_disagreements", spy_disagreements)
    result_df = audit(build_merkle_trees(spark, rows, fan_out=8), list("abc"))
    digests = [hashlib.sha256(record).hexdigest() for record in (b"rot", b"same")]
    assert_same_rows(result_df, [("a", "f", 77, "altered", 3, 4, *digests)])
    assert node_counts == [3 * 2, 3 * 8, 3 * 8]


def test_audit_handles_ties_nulls_and_duplicates(spark):
    rows = [(replica, None, 0, b"") for replica in "aab"] + [("c", "", 0, b"")]
    rows += [(None, "f", 0, b"x"), ("a", "f", None, b"x"), ("a", "f", 5, b"extra")]
    rows += [("a", "g", 0, b"1"), ("b", "g", 0, b"2")]
    rows += [(replica, "h", 0, b"1") for replica in "abc"] + [("b", "h", 0, b"2")]
    result_df = audit(build_merkle_trees(spark, rows), list("abc")).select(
        "replica", "file", "finding"
    )
    expected = [
        ("a", "f", "extra"),
        ("b", "h", "altered"),
        *((r, "g", "disputed") for r in "abc"),
    ]
    assert_same_rows(result_df, expected)


def test_audit_handles_empty_archive(spark, tmp_path):
    folder = str(tmp_path / "warc")
    write_warc(
        spark.createDataFrame([], "url string, html string"),
        folder,
        "2024-01-31T12:00:00Z",
    )
    assert audit_folders(spark, {"a": folder, "b": folder}).isEmpty()


def test_audit_identifies_nested_files_by_relative_path(spark, tmp_path):
    # Synthetic records. Two files share a basename; one is deliberately altered in one replica.
    record = b"WARC/1.1\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 4\r\n\r\ntext\r\n\r\n"
    files = ["top.warc", "2024/01/crawl.warc", "2024/02 a+b%/crawl.warc"]
    folders = {"a": tmp_path / "a", "b": tmp_path / "far away/b", "c": tmp_path / "c"}
    for folder in folders.values():
        for file in files:
            (folder / file).parent.mkdir(parents=True, exist_ok=True)
            (folder / file).write_bytes(record * 2)
    (folders["b"] / files[2]).write_bytes(record + record.replace(b"text", b"test"))
    result_df = audit_folders(
        spark, {name: f"{folder}/" for name, folder in folders.items()}
    )
    expected = [("b", files[2], len(record), "altered")]
    assert_same_rows(result_df.select("replica", "file", "offset", "finding"), expected)
    single_file_df = read_warc(spark, str(folders["a"] / files[1])).select(
        "file", "offset"
    )
    assert_same_rows(single_file_df, [("crawl.warc", 0), ("crawl.warc", len(record))])
