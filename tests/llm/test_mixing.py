"""Test raking (iterative proportional fitting) against its targets and a NumPy reference."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aulario.llm import cli, mixing
from aulario.llm.mixing import (
    Margin,
    calibrate,
    draw_sample,
    keyword_topic,
    compute_residuals,
    word_count,
)
from aulario.llm.queries import source_mixture
from tests.llm.support import documents, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan

SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"
TARGETS = {
    "source": {"big": 4, "small": 3, None: 3},
    "lang": {"en": 0.5, "fr": 0.5, "unseen": 0.2},
    "topic": {"news": 2, "code": 1},
}
MARGINS = [Margin(column, shares) for column, shares in TARGETS.items()]


@pytest.fixture(scope="module")
def rows():
    rng, records = random.Random(0), []
    for doc_id in range(20_000):
        source = rng.choices(["big", "small", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "fr"], [4, 1] if source == "big" else [1, 1])[0]
        records.append(
            (doc_id, source, lang, rng.choice(["news", "code"]), rng.randint(1, 99))
        )
    return records


def fit_reference_rates(rows, fraction):
    axis_levels = [["big", "small", None], ["en", "fr"], ["news", "code"]]
    tokens = np.zeros([len(levels) for levels in axis_levels])
    for _, *cell, n_tokens in rows:
        tokens[
            tuple(levels.index(value) for levels, value in zip(axis_levels, cell))
        ] += n_tokens
    fitted = tokens.copy()
    for axis in [0, 1, 2] * 100:
        shares = np.array(
            [list(TARGETS.values())[axis][value] for value in axis_levels[axis]]
        )
        view = np.moveaxis(fitted, axis, -1)
        view *= shares / shares.sum() * fraction * tokens.sum() / view.sum(axis=(0, 1))
    return {
        tuple(levels[i] for levels, i in zip(axis_levels, index)): rate
        for index, rate in np.ndenumerate(fitted / tokens)
    }


@pytest.mark.parametrize("max_values", [mixing.MAX_BROADCAST_VALUES, 2])
def test_probabilities_match_numpy_reference(spark, monkeypatch, rows, max_values):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_VALUES", max_values)
    cells_df = calibrate(spark.createDataFrame(rows, SCHEMA), MARGINS, 0.25)
    actual = {tuple(row.cell): row.probability for row in cells_df.collect()}
    assert actual == pytest.approx(fit_reference_rates(rows, 0.25), rel=1e-3)


def test_sample_meets_margin_targets_with_saturated_cells(spark, rows):
    docs_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    sample_df = draw_sample(docs_df, MARGINS, calibrate(docs_df, MARGINS, 0.5))
    assert sample_df.columns == [*docs_df.columns, "probability", "sampled"]
    results = sample_df.collect()
    budget = 0.5 * sum(row[-1] for row in rows)
    assert max(row.probability for row in results) == 1
    shares = {"source": [0.3, 0.3, 0.4], "lang": [0.5, 0.5], "topic": [1 / 3, 2 / 3]}
    for column, expected in shares.items():
        token_shares = Counter()
        for row in results:
            token_shares[row[column]] += row.n_tokens * row.sampled / budget
        assert sorted(token_shares.values()) == pytest.approx(expected, rel=0.03)


def test_edge_case_rows_and_infeasible_targets(spark):
    rows = [(n, "big", None, None, 10) for n in range(100)] + [
        (7, "rare", None, None, 5)
    ] * 2
    rows += [(None, "unwanted", None, None, 90), (200, "void", None, None, None)]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumn("sampled", F.lit("stale"))
    margins = [Margin("source", {"big": 1, "rare": 1, "void": 1})]
    sample_df = draw_sample(docs_df, margins, calibrate(docs_df, margins, 0.5))
    rates = {"big": 0.275, "rare": 1.0, "unwanted": 0.0, "void": 0.0}
    assert_same_rows(
        sample_df.select("source", "probability"), [(r[1], rates[r[1]]) for r in rows]
    )
    assert_same_rows(
        sample_df.where("sampled AND source != 'big'").select("doc_id"), [(7,), (7,)]
    )


def test_residuals_report_unconverged_raking(spark, rows):
    cells_df = calibrate(
        spark.createDataFrame(rows, SCHEMA), MARGINS, 0.25, max_sweeps=1
    )
    actual = {
        (row.margin, row.value): row
        for row in compute_residuals(cells_df, MARGINS).collect()
    }
    assert len(actual) == 7 and not any(row.settled for row in actual.values())
    big = actual["source", "big"]
    news = actual["topic", "news"]
    assert big.target == pytest.approx(0.4 * 0.25 * sum(row[-1] for row in rows))
    assert abs(news.residual) < 1 < 0.01 * big.target < abs(big.residual)


def test_cli_accepts_custom_topic_column(spark, tmp_path):
    docs_df = documents(spark, [(n, "one two") for n in range(100)])
    subject = F.when(F.col("doc_id") < 80, "law")
    docs_df.withColumn("subject", subject).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    argv = ["mixture_residuals", "--data", str(tmp_path), "--topic-column", "subject"]
    args = cli.build_parser().parse_args(argv)
    topics_df = args.query(spark, args.data, args.topic_column).where(
        "margin = 'topic'"
    )
    law_tokens = round(100 / (1 + 0.25**0.9))
    result_df = topics_df.selectExpr(
        "value", "tokens", "round(expected)", "round(residual)", "settled"
    )
    assert_same_rows(
        result_df,
        [("law", 160, law_tokens, 0, True), (None, 40, 100 - law_tokens, 0, True)],
    )


def test_empty_input(spark):
    docs_df = spark.createDataFrame([], SCHEMA)
    assert draw_sample(docs_df, MARGINS, calibrate(docs_df, MARGINS, 0.5)).isEmpty()


def test_word_count_and_keyword_topic(spark):
    docs_df = documents(
        spark, enumerate([None, "", " a\tb\nc | d", "x = y | z " * 50_000])
    )
    topic = keyword_topic("text", {"code": [" = "], "table": [" | "]}, "prose")
    expected = [(0, "prose"), (0, "prose"), (5, "table"), (250_000, "code")]
    assert_same_rows(docs_df.select(word_count("text"), topic), expected)


def test_source_mixture_samples_half_of_tokens_without_python_udfs(spark, sample_dir):
    mixture_df = source_mixture(spark, sample_dir)
    assert not any(
        node in get_executed_plan(mixture_df)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
    expected, total = mixture_df.selectExpr(
        "sum(n_tokens * probability)", "sum(n_tokens)"
    ).first()
    assert expected == pytest.approx(total / 2, rel=0.005)
