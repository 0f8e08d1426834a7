import pytest

from aulario.cli import build_parser, main
from aulario.plans.labels import synonym_suggestions
from tests.support import assert_same_rows


def test_passes_options_to_query_and_saves_result(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("aulario.cli.build_session", lambda name: spark)
    path = str(tmp_path / "result")
    main(
        [
            "synonym_suggestions",
            "--data",
            awkward_dir,
            "--max-distance",
            "4",
            "--save",
            path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(path), synonym_suggestions(spark, awkward_dir, 4)
    )


def test_parser_omits_unspecified_job_options():
    args = build_parser().parse_args(
        "catalog_courses_export --data d --output o".split()
    )
    assert vars(args).keys() == {"function", "save", "store", "data_dir", "output_dir"}


@pytest.mark.parametrize(
    "argv",
    [
        [],
        ["track_hosts", "--inbox", "i"],
        ["page_text", "--data", "d", "--output", "o"],
    ],
)
def test_parser_rejects_missing_and_unsupported_options(argv):
    with pytest.raises(SystemExit):
        build_parser().parse_args(argv)
