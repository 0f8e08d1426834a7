"""Test winnowing against a reference implementation and verify its match guarantee."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aulario.llm.winnowing import (
    Winnower,
    format_fingerprint,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    shared_positions,
)
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan

SMALL_WINNOWER = Winnower(k=3, window=4)


def reference_fingerprint(text, winnower):
    """Hash each k-gram independently, then select the rightmost minimum of each window."""
    chars = [
        (i, ord(char.lower()) + 1) for i, char in enumerate(text) if not char.isspace()
    ]
    codes = np.array([code for _, code in chars], np.uint32)
    starts = range(max(len(codes) - winnower.k + 1, min(len(codes), 1)))
    hashes = [
        int(winnower.rolling_hashes(codes[i : i + winnower.k])[0]) >> 16 for i in starts
    ]
    window_starts = starts[: max(len(starts) - winnower.window + 1, 1)]
    windows = (starts[i : i + winnower.window] for i in window_starts)
    selected = {min(reversed(window), key=hashes.__getitem__) for window in windows}
    return [(hashes[i], chars[i][0]) for i in sorted(selected)]


@given(st.text("abB \n\N{GRINNING FACE}\0", max_size=40))
def test_selection_matches_reference(text):
    assert list(zip(*SMALL_WINNOWER.select(text))) == reference_fingerprint(
        text, SMALL_WINNOWER
    )


def test_ties_select_rightmost_kgram():
    assert SMALL_WINNOWER.select("a" * 9)[1].tolist() == [3, 4, 5, 6]


def test_long_text_matches_reference():
    text = prose(0, 7000)
    assert list(zip(*Winnower().select(text))) == reference_fingerprint(
        text, Winnower()
    )


def test_fifty_shared_characters_guarantee_shared_hash():
    winnower = Winnower()
    for seed in range(200):
        shared = prose(seed, 30).replace(" ", "")[:50]
        left, right = (
            prose((seed, n), 30) + shared + prose((n, seed), 30) for n in "ab"
        )
        assert set(winnower.select(left)[0]) & set(winnower.select(right.upper())[0])


def test_jaccard_similarity_and_shared_positions(spark):
    prefix = prose(1, 300)
    suffix_a = prose(2, 100)
    suffix_b = prose(3, 100)
    pairs = [
        (f"{prefix} {suffix_a}", f"é {prefix} {suffix_b}"),
        (prefix, suffix_a),
        (None, " "),
        ("", "a"),
    ]
    fingerprints_df = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    cols = F.col("a"), F.col("b")
    similar, *others = fingerprints_df.select(
        jaccard_similarity(*cols), shared_positions(*cols)
    ).collect()
    assert 0.5 < similar[0] < 0.7 and len(similar[1]) > 50
    assert all(pos_b == pos_a + 2 for pos_a, pos_b in similar[1])
    assert_same_rows(others, [(0.0, []), (1.0, []), (0.0, [])])


def test_shared_positions_with_long_repeated_and_null_inputs(spark):
    text = prose(0, 150_000)
    pair_df = spark.createDataFrame([(text, f"{text} {text}")], "a string, b string")
    fingerprints_df = pair_df.select(
        fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    original = F.col("a")
    doubled = F.col("b")
    null_col = F.when(F.lit(False), F.col("b"))
    result = fingerprints_df.select(
        shared_positions(original, doubled), shared_positions(original, null_col)
    ).first()
    assert [pos_a for pos_a, _ in result[0]] == Winnower().select(text)[1].tolist()
    assert all(
        pos_b <= pos_a and text[pos_b] == text[pos_a] for pos_a, pos_b in result[0]
    )
    assert result[1] == []


def test_fingerprints_edge_case_rows_without_shuffle(spark):
    rows = [
        (None, "text"),
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (4, prose(0, 150_000)),
    ]
    result_df = fingerprint_documents(with_clashing_columns(documents(spark, rows)))
    selected = ((doc_id, Winnower().select(text or "")) for doc_id, text in rows)
    expected = [
        (doc_id, [array.tolist() for array in arrays]) for doc_id, arrays in selected
    ]
    assert_same_rows(result_df, expected)
    assert "Exchange" not in get_executed_plan(result_df)
    formatted_df = result_df.filter("doc_id IN (2, 3)").select(
        format_fingerprint(F.col("fingerprint"))
    )
    assert {row[0] for row in formatted_df.collect()} == {
        "@",
        f"{expected[3][1][0][0]}@0",
    }
    assert fingerprint_documents(documents(spark, [])).isEmpty()
