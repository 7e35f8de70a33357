"""Every job runs on empty tables and returns an empty or zero-count result."""

import inspect

import pytest

from tidemark.plans import jobs, reports, streams


def plan_functions():
    out = []
    for module in (reports, jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = inspect.signature(fn).parameters
            if fn.__module__ != module.__name__ or name.startswith("_") or list(params)[:2] != ["spark", "tables_dir"]:
                continue
            extra = [p for p in params.values() if p.name not in ("spark", "tables_dir")]
            if all(p.default is not inspect.Parameter.empty for p in extra):
                out.append((module.__name__.rsplit(".", 1)[-1], name, fn))
    return out


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    from tidemark.sources.tables import SCHEMAS

    folder = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("module,name,fn", plan_functions(), ids=lambda v: v if isinstance(v, str) else "")
def test_job_runs_on_empty_tables(spark, empty_folder, module, name, fn):
    assert fn(spark, empty_folder).count() == 0
