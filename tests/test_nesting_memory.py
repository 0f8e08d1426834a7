"""Check that Python worker memory does not grow with Spark's batch size, using synthetic pages."""

import tracemalloc

import pyarrow as pa

from aulario.functions import nesting

PAGE_TOKENS = [
    "<dl>",
    *["<dt>", "text", "</dt>", '<dd class="x">', "text", "</dd>"] * 20,
    "</dl>",
]


def run_nest_pages(pages):
    return nesting.nest_pages(iter([pa.array(pages, pa.list_(pa.string()))]))


def test_peak_memory_does_not_grow_with_batch_size():
    def measure_peak_memory(n_pages):
        outlines = run_nest_pages([PAGE_TOKENS] * n_pages)
        tracemalloc.start()
        try:
            assert sum(map(len, outlines)) == n_pages
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(2_400) < 1.5 * measure_peak_memory(400)


def test_outlines_do_not_depend_on_slice_size(monkeypatch):
    pages = [
        PAGE_TOKENS,
        None,
        [],
        ["<p>", "text"],
        PAGE_TOKENS * 3,
        None,
        ["<table>", "<b>", "text"],
    ]
    (unsliced,) = run_nest_pages(pages)
    monkeypatch.setattr(nesting, "SLICE_TOKENS", 5)
    slices = list(run_nest_pages(pages))
    assert (
        len(slices) > 3 and pa.concat_arrays(slices).to_pylist() == unsliced.to_pylist()
    )
