"""Test content-defined chunking and passage deduplication using injected duplicates."""

import re

import numpy as np
import pytest

from aulario.llm.passages import Chunker, deduplicate_passages, remove_repeated_passages
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import assert_same_rows


def get_digests(text):
    return set(Chunker().digests(text.encode())[0])


def brute_force(rows):
    """Yield documents in ID order with every previously seen 25-word span removed."""
    seen = set()
    for doc_id, text in sorted(rows):
        data = text.encode()
        keep_mask = np.ones(len(data), bool)
        words = list(re.finditer(rb"\S+", data))
        for first, last in zip(words, words[24:]):
            span = slice(first.start(), last.end())
            keep_mask[span] &= data[span] not in seen
            seen.add(data[span])
        yield doc_id, np.frombuffer(data, np.uint8)[keep_mask].tobytes().decode()


def test_gear_hash_matches_bytewise_rolling_hash():
    chunker = Chunker()
    data = np.frombuffer(prose(0, 40, "fr").encode(), np.uint8)
    rolling_hash, expected = 0, []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(chunker.gear_hashes(np.array([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert chunker.gear_hashes(data).tolist() == expected


def test_insertion_changes_only_nearby_digests():
    prefix, suffix = prose(1, 500), prose(2, 500)
    original = get_digests(f"{prefix} {suffix}")
    assert len(original) > 150
    assert len(original - get_digests(f"{prefix} inserted words {suffix}")) < 12


@pytest.mark.parametrize(("length", "is_caught"), [(51, True), (24, False)])
def test_duplicate_detection_depends_on_passage_length(length, is_caught):
    for seed in range(300):
        passage = prose(seed, length)
        left, right = (
            f"{prose((seed, n), 20)} {n} {passage} {n} {prose(n, 20)}" for n in "ab"
        )
        assert bool(get_digests(left) & get_digests(right)) == is_caught


def test_chunks_text_without_spaces():
    ideographs = "".join(chr(0x4E00 + n * 37 % 5000) for n in range(200))
    assert get_digests(ideographs[:120]) & get_digests(ideographs[50:])


def test_keeps_only_first_occurrence_of_passage(spark, unmerged):
    passage = prose("passage", 80, "fr")
    line = prose("line", 12)
    rows = [(n, f"{prose(n, 60)}\n{passage}\n{prose(-n, 40)}") for n in range(1, 60)]
    rows += [(n, f"{line}\n{prose(n, 200)}") for n in range(60, 90)]
    rows += [(90, rows[70][1]), (91, f"{prose('twice', 70)} and {prose('twice', 70)}")]
    results = remove_repeated_passages(documents(spark, rows[::-1])).collect()
    assert_same_rows([row[:2] for row in results], brute_force(rows))
    for doc_id, text, removed_chars, removed_spans in results:
        original = dict(rows)[doc_id]
        assert removed_chars == len(original) - len(text)
        removed_bytes = sum(end - start for start, end in removed_spans)
        assert removed_bytes == len(original.encode()) - len(text.encode())
        if doc_id == 1 or 60 <= doc_id < 90:
            assert text == original
        elif doc_id < 60:
            assert text.startswith(prose(doc_id, 59)) and removed_chars >= len(passage)


def test_removes_duplicate_passage_at_exact_word_boundaries(spark, unmerged):
    def make_document(doc_id, passage):
        return (
            doc_id,
            f"{prose(doc_id, 70)} {doc_id} {passage} {doc_id} {prose(-doc_id, 70)}",
        )

    passages = {n: prose(("passage", n), 51) for n in range(1, 200)}
    originals = [make_document(n, passage) for n, passage in passages.items()]
    duplicates = [make_document(1000 + n, passage) for n, passage in passages.items()]
    result_df = remove_repeated_passages(
        documents(spark, originals + duplicates)
    ).select("doc_id", "text")
    assert_same_rows(
        result_df, originals + [make_document(1000 + n, "") for n in passages]
    )


def test_edge_case_rows(spark):
    text, long_text = prose(1, 100), prose(2, 150_000)
    rows = [
        (None, text),
        (5, text),
        (5, text),
        (5, "short"),
        (6, None),
        (7, ""),
        (8, "short"),
    ]
    rows += [(9, long_text), (10, long_text)]
    docs_df = with_clashing_columns(documents(spark, rows))
    expected = [(None, ""), *rows[1:-1], (10, "")]
    assert_same_rows(
        remove_repeated_passages(docs_df).select("doc_id", "text"), expected
    )
    deduped_df = deduplicate_passages(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), rows[1:-1])


def test_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
