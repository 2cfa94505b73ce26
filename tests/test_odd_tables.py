"""Every job with a SQL reference, run on the small tables with nulls,
repeated deliveries and repeated keys."""

import pytest

from tests.helpers import assert_same, duck, odd_dir
from tidewater.plans import (feed, joins, lateness, readings, running, sql_jobs, topn,
                             windowed, words)

MODULES = [feed, joins, lateness, readings, running, sql_jobs, topn, windowed, words]


def _pairs():
    out = []
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(m, name[:-4].lower(), None)
                if callable(fn):
                    out.append((fn, getattr(m, name)))
    return out


# returns an extra column (the task index) that SQL cannot state
OWN_TEST = {"map_with_lifecycle"}
PAIRS = [p for p in _pairs() if p[0].__name__ not in OWN_TEST]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_on_odd_tables(spark, job, sql):
    assert_same(job(spark, odd_dir()), duck(odd_dir()), sql)


def test_map_with_lifecycle_on_odd_tables(spark):
    df = feed.map_with_lifecycle(spark, odd_dir())
    assert_same(df.select("offset", "level_plus_one"), duck(odd_dir()), feed.MAP_WITH_LIFECYCLE_SQL)
