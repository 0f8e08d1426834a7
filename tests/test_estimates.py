"""Check sketches against exact counts and evaluate ML queries on held-out examples."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from aulario.operators.classify import classify
from aulario.plans import fetches, learned, templates
from tests.awkward import generate_edge_case_rows
from tests.model import text
from tests.model.crawl import Crawl, grouped
from tests.support import read_rows, write_tables


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write a fetch log large enough for the sketches to be approximate, plus edge-case rows."""
    rng = random.Random(0)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    log = generate_edge_case_rows("fetch_log")
    requests = generate_edge_case_rows("teaching_requests")
    for n in range(1000, 91_000):
        url = f"u{int(rng.paretovariate(0.08))}" + rng.choice(["", "", "#x"])
        started_at = start + timedelta(seconds=3 * n)
        host = rng.choice("hhhi")
        elapsed_ms = int(rng.lognormvariate(7, 1.5))
        log.append(
            (n, n, url, host, 0, started_at, elapsed_ms, rng.random() < 0.7, None, None)
        )
        requests.append((n, None, url, started_at))
    return write_tables(
        tmp_path_factory.mktemp("busy"), fetch_log=log, teaching_requests=requests
    )


def test_site_coverage_is_within_five_percent(spark, busy_dir):
    groups = defaultdict(list)
    for row in read_rows(busy_dir, "fetch_log"):
        for period in ("all", row["started_at"].date().isoformat()):
            groups[row["host"], period].append(row)
    results = fetches.approx_site_coverage(spark, busy_dir).collect()
    estimates = {row[:2]: row[2:] for row in results}
    assert estimates.keys() == groups.keys()
    for key, rows in groups.items():
        exact = len({row["url"] for row in rows}), len(
            {row["url"] for row in rows if row["ok"]}
        )
        assert estimates[key] == pytest.approx(exact, rel=0.05)


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, busy_dir):
    attempts = {
        row["attempt_id"]: row for row in read_rows(busy_dir, "fetch_log")
    }.values()
    timed_attempts = (
        row for row in attempts if row["ok"] and row["elapsed_ms"] is not None
    )
    attempts_by_host = grouped(timed_attempts, lambda row: row["host"])
    results = fetches.approx_fetch_latency(spark, busy_dir).collect()
    assert {row.host for row in results} == attempts_by_host.keys()
    for host, n_timed, n_slow, *percentiles in results:
        latencies = [row["elapsed_ms"] for row in attempts_by_host[host]]
        assert (n_timed, n_slow) == (
            len(latencies),
            sum(latency > 20_000 for latency in latencies),
        )
        for q, value in zip((0.5, 0.95, 0.99), percentiles):
            assert value in latencies
            assert sum(latency < value for latency in latencies) / n_timed <= q + 0.005
            assert sum(latency <= value for latency in latencies) / n_timed >= q - 0.005


def test_hot_urls_match_exact_heavy_hitters(spark, busy_dir):
    urls = (text.cut(row["url"]) for row in read_rows(busy_dir, "teaching_requests"))
    counts = Counter(filter(None, urls))
    hot_urls = {url: n for url, n in counts.items() if 1000 * n >= counts.total()}
    assert len(counts) > 20_000 and hot_urls
    assert dict(fetches.approx_hot_urls(spark, busy_dir).collect()) == hot_urls


@pytest.mark.parametrize(
    "query", [learned.learned_section_field, learned.learned_sector_fill]
)
def test_held_out_accuracy_beats_majority_class_baseline(spark, sample_dir, query):
    rows = query(spark, sample_dir).collect()
    held_out = [row[-3:-1] for row in rows if row[-3] is not None]
    accuracy = sum(label == predicted for label, predicted in held_out) / len(held_out)
    baseline = Counter(label for label, _ in held_out).most_common(1)[0][1] / len(
        held_out
    )
    assert len(held_out) >= 100 and accuracy > baseline + 0.3
    assert all(0 < row.confidence <= 1 for row in rows)


def test_held_out_examples_are_excluded_from_training(spark, tmp_path):
    sets = [
        (
            n,
            None,
            [
                ("Sede", "nord", None),
                ("Altro" if n % 5 == 0 else "Testi", "libro", None),
            ],
        )
        for n in range(100)
    ]
    edge_cases = [
        None,
        ("Note", "?!", None),
        (None, "NORD", None),
        ("Sede", " ", None),
        ("Sede", "x", []),
    ]
    data_dir = write_tables(
        tmp_path, section_sets=[*sets, (101, None, edge_cases), (102, None, None)]
    )
    rows = {
        row[:2]: row[2:]
        for row in learned.learned_section_field(spark, data_dir).collect()
    }
    held_out = {(n, pos) for n in range(0, 100, 5) for pos in (0, 1)}
    assert rows.keys() == held_out | {(101, 1), (101, 2)}
    assert {rows[key][:2] for key in held_out} == {("sede", "sede"), ("altro", "testi")}
    assert rows[101, 2][1:] == rows[0, 0][1:]
    assert rows[101, 1][2] == pytest.approx(0.5)


def test_classify_returns_no_predictions_without_training_data(spark):
    texts_df = spark.createDataFrame(
        [(1, "a", None)], "id int, text string, label string"
    )
    assert classify(texts_df.filter("label IS NOT NULL"), texts_df, ["id"]).isEmpty()


def test_template_clusters_separate_page_types(spark, sample_dir):
    selectors = {
        "home": "#offerta-formativa",
        "department": "#main-content",
        "course": ".schede",
        "cards": ".card-insegnamento-right",
        "list": ".flex-container a",
        "teaching": ".insegnamento-accordion",
        "older teaching": "h2.u-filetto ~ .accordion",
    }
    pages = Crawl(partial(read_rows, sample_dir)).by_id
    rows = templates.page_template_clusters(spark, sample_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(pages)
    cluster_sizes = Counter(row.cluster_id for row in rows)
    assert all(row.cluster_size == cluster_sizes[row.cluster_id] for row in rows)

    counts = Counter(
        (row.cluster_id, page_type)
        for row in rows
        for page_type, selector in selectors.items()
        if pages[row.page_id].dom.one(selector)
    )
    for axis, min_purity in (
        (0, 0.97),
        (1, 0.85),
    ):  # Cluster purity, then inverse purity
        max_counts = (
            max(map(counts.get, keys))
            for keys in grouped(counts, lambda p: p[axis]).values()
        )
        assert sum(max_counts) / counts.total() > min_purity


def test_similar_structures_cluster_despite_dissimilar_bucket_leader(
    spark, monkeypatch
):
    monkeypatch.setattr(templates, "_buckets", lambda structure: F.array(F.lit(0)))
    structures = (
        [list("abcd")] * 3 + [[str(n)] for n in range(20)] + [list("wxyz"), list("xyz")]
    )
    rows = [(page_id, None, structure) for page_id, structure in enumerate(structures)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, read_as string, structure array<string>"
    )
    actual = dict(
        templates.cluster_templates(pages_df).select("page_id", "cluster_id").collect()
    )
    assert actual == {n: n for n in range(24)} | {1: 0, 2: 0, 24: 23}


def test_redesigned_pages_form_a_separate_cluster(spark, tmp_path):
    def make_html(prefix, extra=""):
        return (
            "".join(f'<div class="{prefix}{n}"><p>x</p></div>' for n in range(5))
            + extra
        )

    designs = [
        [make_html("old")] * 5 + [make_html("old", '<b class="x">')],
        [make_html("new")] * 2,
        [None, ""],
    ]
    pages = [
        (str(design), html) for design, group in enumerate(designs) for html in group
    ]
    rows = [
        {"page_id": n, "url": url, "html": html} for n, (url, html) in enumerate(pages)
    ]
    df = templates.page_template_clusters(
        spark, write_tables(tmp_path, catalog_pages=rows * 2)
    )
    assert {(row.url, row.cluster_id) for row in df.collect()} == {
        ("0", 0),
        ("1", 6),
        ("2", 8),
    }
