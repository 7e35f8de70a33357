"""Each report whose result SQL can state is compared with its reference SQL in DuckDB."""

import os

import pytest

import oracle
from tidemark.plans import jobs, reports, streams
from tidemark.plans.sql import reference_sql

MODULES = (reports, jobs, streams)
STREAMING = {n for n in reference_sql() if hasattr(streams, n)}


def plan_function(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def folders(root):
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/../odd"):
        out.append(os.path.normpath(f"{root}/../odd"))
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_report_matches_reference_sql(spark, data_root, name):
    for folder in folders(data_root):
        con = oracle.duck(folder)
        result = plan_function(name)(spark, folder)
        d = oracle.diff(result, con, reference_sql()[name])
        assert d is None, f"{name} at {folder}: {d}"
