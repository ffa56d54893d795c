"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

import frames
from huella import jobs
from huella.plans import sql

NAMES = sorted(n.lower() for n in dir(sql)
               if n.isupper() and hasattr(jobs, n.lower()) and isinstance(getattr(sql, n), str))


@pytest.mark.parametrize("name", NAMES)
def test_smallest_scale(spark, smallest, name):
    got = getattr(jobs, name)(spark, smallest).collect()
    want = frames.sql_rows(frames.duck(smallest), getattr(sql, name.upper()))
    assert frames.diff(got, want) == ""


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, odd, name):
    got = getattr(jobs, name)(spark, odd).collect()
    want = frames.sql_rows(frames.duck(odd), getattr(sql, name.upper()))
    assert frames.diff(got, want) == ""
