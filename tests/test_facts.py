"""Check that extracted facts do not depend on how captures are partitioned.

In a large table, adjacent captures are processed by the same task.
"""

import pytest

from aulario.extract import document, teaching
from aulario.extract.facts import (
    extract_capture_facts,
    filter_captures_with_fact,
    current_pages,
)
from aulario.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.fixture(params=[1, 3])
def captures(request, spark, data_dir):
    """Return every capture at least twice, with all captures of a URL in the same partition."""
    pages_df = read_table(spark, data_dir, "catalog_pages")
    return pages_df.union(pages_df).repartition(request.param, "url")


def test_current_pages(captures, crawl):
    df = current_pages(captures, document.link_urls).select("page_id", "link_urls")
    assert_same_rows(df, [(page.id, page.links) for page in crawl.current.values()])


def test_extract_capture_facts(captures, crawl):
    df = extract_capture_facts(captures, document.body_text).select(
        "page_id", "body_text"
    )
    assert_same_rows(df, crawl.page_text())


def test_filter_captures_with_fact(captures, crawl):
    df = filter_captures_with_fact(captures, teaching.record).select(
        "page_id", "record.title"
    )
    assert_same_rows(
        df, [(page.id, page.title[0]) for page in crawl.pages if page.record]
    )
