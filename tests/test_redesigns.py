"""Test that redesigns are distinguished from failed captures. Small pages are synthetic."""

from collections import Counter

import pytest

from aulario.plans.redesigns import recrawl_outcomes, redesign_selector_hints
from tests.support import assert_same_rows, read_rows, write_tables

PAGE_BOILERPLATE = (
    '<title>Catalogo</title><script>load()</script><a class="logo">Ateneo</a>'
)


def build_old_list_page(*names):
    links = "".join(f'<p><a href="/{name}">{name}</a></p>' for name in names)
    return f'{PAGE_BOILERPLATE}<h2>Elenco</h2><div class="flex-container">{links}</div>'


def build_new_list_page(*names, cls="offerta"):
    rows = "".join(f'<tr><td><a href="/{name}"> {name}</a></td></tr>' for name in names)
    return f'{PAGE_BOILERPLATE}<table class="{cls}">{rows}</table>'


def captures(pages):
    return [
        {"page_id": n, "url": url, "html": html} for n, (url, html) in enumerate(pages)
    ] * 2


@pytest.fixture(scope="module")
def crawls(tmp_path_factory):
    urls = "same moved other cut loading empty lost".split()
    old_pages = [
        *((url, build_old_list_page("x", "y", "z")) for url in urls),
        ("plain", "<p>x</p>"),
    ]
    new_pages = [
        ("same", build_old_list_page("w")),
        ("moved", build_old_list_page("x")),
        ("moved", build_new_list_page("x", "y", "z", "added")),
        ("other", build_new_list_page("x", "y", cls="altro") + "<h3>y</h3>"),
        ("cut", f"{PAGE_BOILERPLATE}<h2>Elenco</h2><div cla"),
        ("loading", f'{PAGE_BOILERPLATE}<div class="spinner">Attendere</div>'),
        ("empty", ""),
        ("lost", None),
        ("plain", "<b>x</b>"),
        ("new", build_new_list_page("x")),
    ]
    folder = tmp_path_factory.mktemp("crawls")
    return write_tables(
        folder, catalog_pages=captures(old_pages), recrawl_pages=captures(new_pages)
    )


def test_classifies_recrawl_outcomes(spark, crawls):
    expected = [
        ("same", "plain_list", "readable", None, None),
        ("moved", "plain_list", "redesigned", 4, 3),
        ("other", "plain_list", "redesigned", 2, 1),
        ("cut", "plain_list", "damaged", 2, 0),
        ("loading", "plain_list", "damaged", 1, 0),
        ("empty", "plain_list", "damaged", None, None),
        ("plain", None, "never_read", 1, 1),
        ("new", None, "never_read", None, None),
    ]
    assert_same_rows(recrawl_outcomes(spark, crawls).drop("host"), expected)


def test_hint_suggests_selector_matching_most_moved_texts(spark, crawls):
    expected = [("plain_list", "div.flex-container a", "table.offerta a", 3, 0.75)]
    assert_same_rows(redesign_selector_hints(spark, crawls), expected)


def test_detects_renamed_ancestor_class_at_any_depth(spark, tmp_path):
    depths = [0, 5, 6, 300]

    def build_captures(cls):
        return captures(
            (str(n), f'<p class="{cls}">{"<span>" * n}<a href=/x>x') for n in depths
        )

    tables = {
        "catalog_pages": build_captures("flex-container"),
        "recrawl_pages": build_captures("nuovo"),
    }
    outcomes_df = recrawl_outcomes(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        outcomes_df.select("url", "outcome"), [(str(n), "redesigned") for n in depths]
    )


def test_redesign_affects_most_or_none_of_each_sites_pages(spark, sample_dir):
    rows = recrawl_outcomes(spark, sample_dir).collect()
    recaptures = read_rows(sample_dir, "recrawl_pages")
    loaded_urls = {row["url"] for row in recaptures if row["html"] is not None}
    assert sorted(row.url for row in rows) == sorted(loaded_urls)
    page_counts = Counter(row.host for row in rows)
    redesigned_counts = Counter(row.host for row in rows if row.outcome == "redesigned")
    assert 0 < len(redesigned_counts) < len(page_counts)
    assert all(n > page_counts[host] / 2 for host, n in redesigned_counts.items())
