"""Every job that has reference SQL gives the same rows as DuckDB on the same tables.

Jobs are found by convention: a job function ``name`` in a module is
checked against the module's ``NAME_SQL`` constant when there is one.  Runs
at scale 0.01 and on the small tables full of nulls, repeats and odd text.
"""

from __future__ import annotations

import os

import pytest

from rivulet.plans import clicks, names, numbers, people, profits, rides, seeds, senders, ticks
from rivulet.streaming import audience, leaders, windows

from conftest import assert_same_rows, duck

MODULES = [clicks, names, numbers, people, profits, rides, seeds, senders, ticks, windows, leaders, audience]


def _jobs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            sql = getattr(mod, attr.upper() + "_SQL", None)
            fn = getattr(mod, attr)
            if callable(fn) and isinstance(sql, str) and not attr.isupper():
                out.append(pytest.param(mod, attr, id=f"{mod.__name__.rsplit('.', 1)[1]}.{attr}"))
    return out


JOBS = _jobs()


def test_every_job_module_has_sql_checks():
    assert len(JOBS) >= 45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name", JOBS)
def test_job_matches_sql(spark, data_root, folder, mod, name):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = getattr(mod, name)(spark, base).toPandas()
    expected = duck(base).execute(getattr(mod, name.upper() + "_SQL")).df()
    assert_same_rows(got, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_user_estimates_within_bound(spark, data_root, folder):
    # Every estimate within 5% of the exact count, or within 1.
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    est = clicks.site_distinct_users_approx(spark, base).toPandas()
    exact = duck(base).execute(clicks.SITE_DISTINCT_USERS_SQL).df()
    merged = est.merge(exact, on="site", how="outer", suffixes=("_est", ""))
    assert merged["users_est"].notna().all() and merged["users"].notna().all()
    err = (merged["users_est"] - merged["users"]).abs()
    assert ((err <= 1) | (err <= 0.05 * merged["users"])).all()
