"""Test incremental refreshes of the teaching table against full loads of synthetic catalogues."""

import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from aulario.jobs import refresh
from aulario.jobs.refresh import LiveTeachings
from aulario.plans.visits import Level
from aulario.sources.outputs import BucketedTable, Table
from aulario.sources.tables import read_table
from tests.model.crawl import Crawl
from tests.sites import build_list_page, build_site_pages, build_teaching_page
from tests.support import assert_same_rows, write_tables

ONE = "https://s1.example"
TWO = "https://s2.example"
CONDITIONAL_CARD_HTML = (
    '<div class="card-insegnamento-right"><a href="{}">x</a><div class="card-insegnamento-footer">'
    '<div class="card-insegnamento-cfu">12 CFU</div></div></div>'
)
SPLIT_MODULES_HTML = '<div class="insegnamento-links"><p>diviso in moduli</p><li><a href=t1#m><li><a href=t2>'


class IncrementalLoadHarness:
    """Load page batches into a table and check it against a reference model of all batches so far."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.captures = []

    @property
    def table(self):
        return LiveTeachings(self.spark, str(self.folder / "out"))

    def __call__(self, day, pages, site_ids=(1, 2)):
        sites = [{"site_id": n, "home_url": f"https://s{n}.example/"} for n in site_ids]
        sites = [site | {"layout": "cards"} for site in sites]
        captured_at = datetime(2025, 9, day, tzinfo=UTC)
        first_id = len(self.captures)
        batch = [
            {"page_id": n, "url": url, "captured_at": captured_at, "html": html}
            for n, (url, html) in enumerate(pages.items(), first_id)
        ]
        data_dir = write_tables(
            self.folder / str(first_id), catalog_sites=sites, catalog_pages=batch * 2
        )
        tables = {"catalog_sites": sites, "catalog_pages": self.captures + batch}
        table = self.table
        changes_df = table.refresh(
            *(read_table(self.spark, data_dir, name) for name in tables)
        )
        self.captures += batch
        assert_same_rows(table.read(), Crawl(tables.get).catalog_teachings_export(None))
        return Counter(row.change for row in changes_df.collect())

    def stored(self, name):
        return self.spark.read.parquet(str(self.folder / "out" / name))


@pytest.fixture
def deliver(spark, tmp_path):
    harness = IncrementalLoadHarness(spark, tmp_path)
    cross_site_pages = {
        f"{TWO}/l0": CONDITIONAL_CARD_HTML.format(f"{ONE}/t0")
        + build_list_page(f"{ONE}/t2", f"{ONE}/t2")
    }
    assert harness(
        10, build_site_pages(1) | build_site_pages(2) | cross_site_pages
    ) == {"added": 7}
    return harness


def test_changed_page_recomputes_only_affected_courses(deliver):
    assert deliver(11, {f"{ONE}/t0": SPLIT_MODULES_HTML}) == {
        "added": 1,
        "changed": 1,
        "removed": 1,
    }
    links_df = deliver.stored("live_links/v1").filter("revision = 2")
    path_deltas = {f"{ONE}/t0": -1, f"{ONE}/t1#m": 1, f"{ONE}/t2": 1}
    expected = [
        (2, Level.TEACHING.value, *url_delta) for url_delta in path_deltas.items()
    ]
    assert_same_rows(links_df.select("site_id", "level", "url", "n_paths"), expected)
    teachings_df = deliver.stored("live_teachings/v1").filter(
        "revision = 2 AND site_id = 2"
    )
    assert_same_rows(
        teachings_df.select("source_url", "n_paths"), zip(path_deltas, (0, 1, 3))
    )


def test_failed_refresh_is_not_committed_and_compaction_preserves_rows(
    deliver, monkeypatch
):
    original_append = Table.append
    pages = {f"{TWO}/l0": build_list_page(f"{ONE}/t2")}

    def append_then_fail(table, rows):
        original_append(table, rows)
        if "live_teachings" in table.path:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", append_then_fail)
        deliver(11, pages)
    assert deliver.table.read().count() == 7
    monkeypatch.setattr(refresh, "COMPACT_EVERY", 3)
    assert deliver(11, pages) == {"removed": 1}
    revision_counts_df = deliver.stored("live_teachings/v2").groupBy("revision").count()
    assert_same_rows(revision_counts_df, [(0, 7), (3, 2)])


def test_handles_changes_at_every_level_and_late_arriving_captures(deliver):
    pages, rng = build_site_pages(1) | build_site_pages(2) | build_site_pages(
        3
    ), random.Random(0)
    for url in [url for url in pages if url[-1] in "012" and rng.random() < 0.5]:
        pages[url] = pages[url[:-1] + rng.choice("012")] * rng.choice([1, 2])
    pages[f"{ONE}/"] = pages[f"{ONE}/"].replace("2023/2024", "2024/2025")
    pages |= {f"{ONE}/c2": "Loading", f"{ONE}/t1": build_teaching_page("Nuova", 9)}
    pages |= dict.fromkeys(
        f"{ONE}/{failed_path}" for failed_path in ("?anno=1", "d1", "c1", "l1")
    )
    assert deliver(11, pages, site_ids=(1, 3)).keys() == {"added", "changed", "removed"}
    assert not deliver(1, build_site_pages(1), site_ids=(1, 3))


def test_large_batch_does_not_rescan_pages_at_every_level(spark, tmp_path, monkeypatch):
    original_scan = BucketedTable.scan
    page_scans = []
    harness = IncrementalLoadHarness(spark, tmp_path)

    def spy_scan(table, keys=None):
        page_scans.append("live_pages" in table.path)
        return original_scan(table, keys)

    monkeypatch.setattr(BucketedTable, "scan", spy_scan)
    assert harness(10, build_site_pages(1)) == {"added": 3}
    assert sum(page_scans) == 2  # One scan for the links and one for the records
    page_scans.clear()
    assert harness(11, build_site_pages(2)) == {"added": 3}
    assert sum(page_scans) == 3  # One additional scan for change detection


@pytest.mark.parametrize("share", [0, 2], ids=["in bulk", "by lookups"])
def test_bulk_and_lookup_traversals_agree_on_edge_cases(
    spark, tmp_path, monkeypatch, share
):
    monkeypatch.setattr(refresh, "BULK_SHARE", share)
    pages = build_site_pages(1) | build_site_pages(2)
    # One page serves as department, course and list, and one split teaching has no modules.
    pages[f"{ONE}/d0"] = "</p>".join(pages[f"{ONE}/{prefix}0"] for prefix in "cld")
    pages[f"{ONE}/d0"] = (
        pages[f"{ONE}/d0"].replace('"c0"', '"d0"').replace('"l0"', '"d0#list"')
    )
    pages |= {
        f"{ONE}/l1": "".join(
            map(CONDITIONAL_CARD_HTML.format, ("t1", "t2", "t2", "gone", ""))
        ),
        f"{ONE}/t1": SPLIT_MODULES_HTML.partition("<li>")[0],
        f"{ONE}/l2": "",
        f"{TWO}/d0": pages[f"{TWO}/d0"].replace("corsi-group-title", ""),
        f"{TWO}/c1": None,
        None: build_list_page("t0"),
    }
    assert IncrementalLoadHarness(spark, tmp_path)(10, pages) == {"added": 4}
