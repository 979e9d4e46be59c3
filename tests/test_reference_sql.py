"""Every job with a reference SQL constant (``<NAME>_SQL`` in the module's
``*_sql`` companion) returns exactly the rows that SQL returns, on the
regular test tables and on the copy with nulls, repeats and odd rows."""

from __future__ import annotations

import importlib

import pytest

from .conftest import assert_same_rows, duck

MODULES = ["clickstream", "words", "sensors", "orders", "activity", "hospital", "members"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            jobs = importlib.import_module(f"eventlens.plans.{m}")
            sqls = importlib.import_module(f"eventlens.plans.{m}_sql")
        except ModuleNotFoundError:
            continue
        for const in dir(sqls):
            if const.endswith("_SQL") and not const.endswith("_EXACT_SQL"):
                name = const[: -len("_SQL")].lower()
                out.append(pytest.param(getattr(jobs, name), getattr(sqls, const), id=name))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base), sql)
