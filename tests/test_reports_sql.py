"""Every report that plain SQL can state, against that SQL on the same files."""

import os

import pytest

from saleslens import jobs
from saleslens.plans import sql
from tests.helpers import duck_frame, mismatches

STATEMENTS = sql.statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_sql(spark, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    job = getattr(jobs, name)
    actual = job(spark, base).toPandas()
    expected = duck_frame(base, STATEMENTS[name])
    key = sql.KEYS[name] or None
    if key is None:
        actual["_k"], expected["_k"] = 1, 1
        key = ["_k"]
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(expected)
    assert mismatches(actual, expected, key, tol=1e-6) == {}
