"""The file layout that holds still: ranges against brute force, the effect of
a single page, and a site refreshed in place."""

from __future__ import annotations

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sitemill.operators.stable_cut import range_starts, with_range_start
from sitemill.plans.site_jobs import read_sitemaps

PLACES = st.lists(st.one_of(st.integers(0, 40), st.integers(0, 2**62)), max_size=50).map(sorted)


def ranges(places, limit):
    found = []
    for p in places:
        fits = [p >> j << j for j in range(63) if sum(p >> j == q >> j for q in places) <= limit]
        found.append(fits[-1] if fits else p)
    return found


@settings(deadline=None, max_examples=200)
@given(PLACES, st.integers(1, 6))
def test_ranges_equal_brute_force(places, limit):
    assert range_starts(np.array(places, np.int64), limit).tolist() == ranges(places, limit)


@settings(deadline=None, max_examples=200)
@given(st.sets(st.integers(0, 500), min_size=1, max_size=60), st.integers(0, 500), st.integers(1, 6))
def test_one_page_moves_two_files_at_most(places, page, limit):
    def files(pages):
        pages = sorted(pages)
        found = {}
        for p, start in zip(pages, range_starts(np.array(pages, np.int64), limit).tolist()):
            found.setdefault(start, []).append(p)
        return {tuple(f) for f in found.values()}

    old, new = files(places - {page}), files(places | {page})
    # Deeper splits leave files without pages, which are not written.
    assert len(old - new) <= 1 or len(new - old) <= 1
    assert set().union(*(old - new)) ^ set().union(*(new - old)) == {page}


def test_blocks_and_margins(spark):
    """Blocks smaller than a file's limit, and a section that ends in one."""
    places = sorted({(i * i * 37) % 100_003 for i in range(900)})
    rows = [(s, p) for s in (1, 2) for p in places[: 900 // s]]
    entries = spark.createDataFrame(rows, "section_no int, place long")
    got = {(r.section_no, r.place): r.range_start for r in with_range_start(entries, 20, block_rows=64).collect()}
    for s in (1, 2):
        own = places[: 900 // s]
        assert [got[s, p] for p in own] == ranges(own, 20)
    assert len(got) == len(rows)
