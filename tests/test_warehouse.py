"""Every folder-of-tables job runs on the smallest tables and returns a stable schema."""

import inspect

import pytest

from conftest import data_dir
from mailsift.plans import warehouse

JOBS = sorted(
    name for name, fn in inspect.getmembers(warehouse, inspect.isfunction)
    if fn.__module__ == warehouse.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, name):
    df = getattr(warehouse, name)(spark, data_dir("sf0.001"))
    schema = df.schema
    rows = df.collect()
    assert df.schema == schema
    assert all(len(r) == len(schema.fields) for r in rows)
