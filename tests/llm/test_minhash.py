"""Test MinHash near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
import re
from itertools import combinations

import pytest

from aulario.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from aulario.llm.queries import near_duplicate_documents
from tests.llm.support import (
    documents,
    find_component_roots,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, read_rows

MINHASH = MinHashConfig(shingle_words=3, threshold=0.85)


def get_shingles(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    return {
        tuple(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    }


def brute_force(rows):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if 0 < 85 * max(len(a), len(b)) <= 100 * min(len(a), len(b))
        and 100 * len(a & b) >= 85 * len(a | b)
    ]
    roots = find_component_roots(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(base, n_changes, rng):
    edited = list(base)
    for i in rng.sample(range(len(base)), n_changes):
        edited[i] = f"new{rng.randrange(10**9)}"
    return edited


def test_signature_collision_rate_estimates_jaccard_similarity():
    config = MinHashConfig(1, coordinates=1024)
    base = [f"w{n}" for n in range(400)]
    left, right = (" ".join(tokens).encode() for tokens in (base[:300], base[100:]))
    matches = config.signature(config.shingles(left)) == config.signature(
        config.shingles(right)
    )
    assert matches.mean() == pytest.approx(0.5, abs=0.05)


def test_groups_spanning_many_blocks_match_brute_force(spark, unmerged):
    rng, base = random.Random(3), words("base", 120)
    texts = [
        apply_random_edits(base, rng.choice([0, 1, 1, 2, 5]), rng) for _ in range(90)
    ]
    for _ in range(
        12
    ):  # Pairs that are similar to the large group but only match each other
        variant = apply_random_edits(base, 3, rng)
        texts += [
            apply_random_edits(variant, 1, rng),
            apply_random_edits(variant, 1, rng),
        ]
    chain = words("chain", 400)
    texts += [chain[i : i + 100] for i in range(0, 300, 6)]
    texts += [words("footer", 13) + [f"own{n}"] for n in range(30)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    small_blocks = MinHashConfig(3, 0.85, block_shingles=36_000)
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), small_blocks), brute_force(rows)
    )


def test_edge_case_texts_and_threshold_boundary(spark):
    distinct = [f"w{n}" for n in range(22)]
    long_text = prose("long", 150_000)
    texts = [None, None, "", " \t\n", "Hi", "hi", "HI  there", "hi\vthere"]
    texts += ["É", "é", "a\xa0b", "a b"]
    texts += [
        " ".join(distinct),
        " ".join(distinct[:19]),
    ]  # 17 of 20 shingles: at the threshold
    texts += [
        " x".join(distinct),
        " x".join(distinct[:18]),
    ]  # 16 of 20: below the threshold
    texts += [long_text, f"{long_text} and more", "la " * 5000, "la la la"]
    rows = [(-(2**62) + i, text) for i, text in enumerate(texts)]
    result_df = near_duplicate_groups(
        with_clashing_columns(documents(spark, rows)), MINHASH
    )
    assert result_df.dtypes == [
        ("doc_id", "bigint"),
        ("n_shingles", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert_same_rows(result_df, brute_force(rows))
    assert result_df.filter("NOT kept").count() == 5


def test_null_and_duplicate_ids(spark):
    text_a = prose(1, 30)
    text_b = prose(2, 30)
    text_c = prose(3, 30)
    rows = [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        *[(4, text_c)] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = near_duplicate_groups(docs_df, MINHASH).select(
        "doc_id", "component_id", "kept"
    )
    expected = [(None, None, True), (2, 1, False), (4, 4, True)] * 2 + [
        (1, 1, True),
        (3, 1, False),
    ]
    assert_same_rows(result_df, expected)
    deduped_df = drop_near_duplicates(docs_df, MINHASH)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[0], rows[1], rows[2], rows[-1]]
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(near_duplicate_documents(spark, sample_dir), brute_force(rows))


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
