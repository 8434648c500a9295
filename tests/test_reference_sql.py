"""Every job that has reference SQL matches DuckDB on the same tables.

The odd folder holds nulls, repeated rows and repeated keys; sf0.001 is the
smallest regular scale.
"""

import os

import pytest

from oracle import compare
from peerrank.plans import (features, metrics, profiles, reference_sql, reference_sql_names,
                            submissions)

JOBS = {}
for module in (features, metrics, profiles, submissions):
    for name in reference_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_sql_has_a_job():
    assert set(reference_sql_names()) == set(JOBS)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    problems = compare(JOBS[name](spark, folder), reference_sql(name), folder)
    assert not problems, "\n".join(problems)
