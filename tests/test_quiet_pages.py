"""Quiet spells of pages against brute force, for changes in any order."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from sitemill.streaming.quiet import quiet_spells

from .conftest import RUN_TIME

WEEK = dt.timedelta(days=7)


def _spells(rows):
    pages = {}
    for cid, table, row, op, at, _, _ in set(rows):
        pages.setdefault((table, row), []).append((at, cid, op))
    found = []
    for page, changes in pages.items():
        kept, gone = [], False
        for at, _, op in sorted(c for c in changes if c[0] <= RUN_TIME):
            if op == "insert" or not gone:
                kept.append((at, op))
                gone = op == "delete"
        for (at, op), (after, _) in zip(kept, [*kept[1:], (None, None)]):
            if op != "delete" and (after or RUN_TIME + dt.timedelta(microseconds=1)) - at > WEEK:
                found.append((*page, (at + WEEK).replace(tzinfo=None), after and after.replace(tzinfo=None)))
    return sorted(found, key=str)


def test_no_changes(spark, workdir):
    assert quiet_spells(spark, os.path.join(workdir, "none"), RUN_TIME).count() == 0
