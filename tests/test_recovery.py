"""Test recovery of redesigned teaching pages against ground truth. Small pages are synthetic."""

import re
from functools import partial

from aulario.jobs.recovery import redesign_record_recovery
from tests.model import text
from tests.model.crawl import Crawl
from tests.sites import build_teaching_page
from tests.support import assert_same_rows, read_rows, write_tables


def extract_expected_values(page):
    labels = [node for node in page.dom.below() if node.tag in ("th", "summary")]
    entries = {
        label.text: label.siblings()[1][0].text
        for label in labels
        if label.siblings()[1]
    }
    return getattr(page.dom.one("h1"), "text", None), *text.fields(
        {"all": (None, entries)}
    )


def test_recovers_sample_regardless_of_css_class_names(spark, sample_dir, tmp_path):
    recaptures = read_rows(sample_dir, "recrawl_pages")
    old_crawl = Crawl(partial(read_rows, sample_dir))
    new_crawl = Crawl({"catalog_sites": [], "catalog_pages": recaptures}.get)
    unparsed_pages = {
        url: page
        for url, page in new_crawl.current.items()
        if old_crawl.at(url).record and not page.record
    }
    rows = redesign_record_recovery(spark, sample_dir).collect()
    keys = [
        (url, page.id, old_crawl.at(url).record[0])
        for url, page in unparsed_pages.items()
    ]
    assert_same_rows([row[:3] for row in rows], keys)

    value_pairs = []
    for row in rows:
        page = unparsed_pages[row.source_url]
        if page.dom.one(".scheda") and "</html>" in page.html:
            value_pairs += zip(row[3:], extract_expected_values(page))
        elif not page.html or page.dom.one(".attesa"):
            assert not any(row[3:])
    n_correct = sum(actual == expected for actual, expected in value_pairs if expected)
    assert n_correct > 500 and n_correct >= 0.99 * sum(map(any, value_pairs))

    def rename_classes(match):
        return match[1] + re.sub(
            r"\b(scheda|titolo|sintesi|piega|testo)\b", r"z-\1-0", match[2]
        )

    for row in recaptures:
        row["html"] = row["html"] and re.sub(
            """(?i)(class=["'])([^"']*)""", rename_classes, row["html"]
        )
    tables = {
        "catalog_pages": read_rows(sample_dir, "catalog_pages"),
        "recrawl_pages": recaptures,
    }
    assert_same_rows(
        redesign_record_recovery(spark, write_tables(tmp_path, **tables)), rows
    )


def test_infers_new_layout_and_quarantines_pages_without_fields(spark, tmp_path):
    boilerplate = "<h1>Ateneo</h1><footer><b>Crediti</b><i>Foto di Nessuno</i></footer>"

    def build_new_page(title, credits, css_class="voce"):
        values = {"Crediti": f"{credits} CFU", "LINGUA:": "Sardo<br>Greco"}
        items = "".join(
            f'<li class="{css_class}"><em>{k}</em><p>{v}' for k, v in values.items()
        )
        return f'{boilerplate}<div class="nome">{title}</div><ul>{items}</ul>'

    new_pages = [build_new_page(f"T{n}", 6) for n in range(4)] + [
        build_new_page("Altro", 9, css_class="unica")
    ]
    new_pages += [boilerplate, "", None, build_teaching_page("T8")]
    old_pages = [build_teaching_page(f"T{n}") for n in range(len(new_pages))]
    tables = {
        name: [
            {"page_id": n, "url": str(n), "html": html} for n, html in enumerate(pages)
        ]
        * 2
        for name, pages in {
            "catalog_pages": old_pages,
            "recrawl_pages": [*new_pages, new_pages[0]],
        }.items()
    }
    df = redesign_record_recovery(
        spark, write_tables(tmp_path, **tables), str(tmp_path)
    )
    values = [*((f"T{n}", "6 CFU") for n in range(4)), ("Altro", "9 CFU")]
    expected = [(n, *fields, "Sardo\nGreco") for n, fields in enumerate(values)]
    columns = "page_id", "title", "crediti", "lingua"
    assert_same_rows(
        df.select(*columns), expected + [(n, None, None, None) for n in (5, 6)]
    )
    stored_df = spark.read.parquet(str(tmp_path / "recovered_teachings/v1"))
    assert_same_rows(stored_df.select(*columns), expected)
    quarantine_df = spark.read.parquet(str(tmp_path / "recovery_quarantine"))
    assert_same_rows(quarantine_df, [(str(n), n, "no_field") for n in (5, 6)])
