"""Test term counts and the source audit against Python and SQL references, on synthetic texts."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aulario.llm import queries
from aulario.llm.divergence import AuditConfig, audit_sources
from aulario.llm.terms import extract_packed_terms, argsort_rows, count_terms
from aulario.queries import load_equivalent_sql
from tests.llm.support import documents, prose, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan

BOUNDARY_LENGTH_TEXT = " ".join(
    "x" * length + end for length in (7, 8, 15, 16, 31, 32, 999) for end in "aB"
)
EDGE_CASE_DOCS = [
    (1, None, None, None),
    (1, "", "", "mute"),
    (None, "123 _ [`{@", "en", None),
    (
        2,
        f"ÉCOLE École école a\xa0b \N{GRINNING FACE}\x00z {BOUNDARY_LENGTH_TEXT}",
        "en",
        "é",
    ),
    (3, "alone", "xx", "only"),
    (4, "rare", "yy", "a"),
    (5, "words", "yy", "\N{GRINNING FACE}"),
    (6, "here", "yy", "￮"),
]


def corpus(n_docs):
    rng = random.Random(0)
    sources = ["hot"] * 4 + list("abcdefg")
    langs = rng.choices(["en", "de"], k=n_docs)
    rows = [
        (n, prose(n, 40, lang), lang, rng.choice(sources))
        for n, lang in enumerate(langs)
    ]
    return [
        *rows,
        *EDGE_CASE_DOCS,
        *[EDGE_CASE_DOCS[3]] * 30,
        (0, prose("long", 100_000), "en", "a"),
    ]


def extract_terms(text):
    return re.findall(rb"[A-Za-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(rows, config):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_freqs[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_shares(counts, vocab):
        total = sum(counts[term] + config.prior for term in vocab)
        return {
            term: 1 + config.scale * (counts[term] + config.prior) // total
            for term in vocab
        }

    def rank_items(part, values):
        sorted_items = sorted(values, key=lambda item: (-values[item], item))
        return [
            (part, item.decode(), values[item], n)
            for n, item in enumerate(sorted_items, 1)
        ]

    for lang, sources in term_freqs.items():
        vocab = [
            term for term, count in doc_freqs[lang].items() if count >= config.min_docs
        ]
        overall_shares = compute_shares(sum(sources.values(), Counter()), vocab)
        source_shares = {
            source: compute_shares(counts, vocab) for source, counts in sources.items()
        }
        for source, shares in source_shares.items():
            others = source_shares.keys() - {source}
            distances = {
                name.encode(): sum(
                    abs(shares[t] - source_shares[name][t]) for t in vocab
                )
                for name in others
            }
            excess = {
                t: shares[t] - overall_shares[t] for t in vocab if sources[source][t]
            }
            overrepresented = rank_items(
                "term", {t: value for t, value in excess.items() if value > 0}
            )
            for row in (
                rank_items("pair", distances) + overrepresented[: config.top_terms]
            ):
                yield lang, source, *row


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aAz@[é€ " + "x" * 30, max_size=80), min_size=1))
def test_packing_preserves_terms_and_sorting_groups_equal_terms(texts):
    actual = Counter()
    for packed_terms, doc_indices in extract_packed_terms(
        [text.encode() for text in texts]
    ):
        order = argsort_rows(packed_terms)
        terms = [row.tobytes().rstrip(b"\0") for row in packed_terms[order]]
        assert all(
            len(term) > packed_terms[0].nbytes / 2 or packed_terms.shape[1] == 1
            for term in terms
        )
        positions = [(terms.index(term), index) for term, index in zip(terms, order)]
        assert positions == sorted(positions)
        actual.update(zip(doc_indices[order].tolist(), terms))
    assert actual == Counter(
        (n, term) for n, text in enumerate(texts) for term in extract_terms(text)
    )


@pytest.mark.parametrize("batch_bytes", [500, 2**24])
def test_counts_do_not_depend_on_batch_size(spark, batch_bytes):
    rows = corpus(60)
    term_freqs = Counter()
    doc_freqs = Counter()
    for _, text, lang, source in rows:
        keys = [
            (lang or "", source or "", term.decode()) for term in extract_terms(text)
        ]
        term_freqs.update(keys)
        doc_freqs.update(set(keys))
    counts_df = count_terms(documents(spark, rows), batch_bytes)
    assert get_executed_plan(counts_df).count("Exchange") == 1
    assert_same_rows(
        counts_df, [(*key, term_freqs[key], doc_freqs[key]) for key in term_freqs]
    )


@pytest.mark.parametrize(
    "audit",
    [
        AuditConfig(),
        AuditConfig(min_docs=3, top_terms=7, sources_per_tile=3, terms_per_block=40),
    ],
)
def test_audit_matches_brute_force_for_any_tile_size(spark, unmerged, audit):
    rows = corpus(400)
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS term", "2 AS total"
    )
    assert_same_rows(audit_sources(docs, audit), brute_force(rows, audit))


def test_shares_are_exact_beyond_64_bits(spark):
    counts_df = spark.sql(
        f"SELECT {10**13 + 1} AS n, {3 * 10**13 + 3} AS total, 3L AS n_terms"
    )
    assert (
        counts_df.select(AuditConfig().share("n", "total")).first()[0] == 1 + 10**9 // 3
    )


def test_audit_handles_empty_input_and_limits_top_terms_before_shuffle(spark):
    result_df = audit_sources(documents(spark, []))
    assert re.search(r"WindowGroupLimit .*, 50, Partial", get_executed_plan(result_df))
    assert result_df.isEmpty()


def test_query_matches_equivalent_sql(spark, sample_dir, tmp_path):
    pq.write_table(
        documents(spark, corpus(400)).toArrow(), tmp_path / "documents.parquet"
    )
    for folder in (sample_dir, str(tmp_path)):
        conn = duckdb.connect()
        conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        result_df = queries.source_divergence(spark, folder)
        expected = conn.sql(load_equivalent_sql(queries.source_divergence))
        assert result_df.dtypes == list(
            zip(expected.columns, ["string"] * 4 + ["bigint", "int"])
        )
        assert_same_rows(result_df, expected.fetchall())
