"""Every query with reference SQL beside it returns the same rows as that SQL
run by DuckDB over the same tables (a small scale and the dirty copy)."""

from __future__ import annotations

import glob
import importlib
import os
import tempfile

import duckdb
import pytest

from tests.oracle import assert_same, duckdb_result

MODULES = ["passengers", "run_reports", "bayes", "backtest", "neighbours"]


def _cases():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(f"tablelearn.plans.{mod_name}")
        for attr in dir(mod):
            if not attr.endswith("_SQL"):
                continue
            fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
            if callable(fn):
                out.append(pytest.param(mod_name, fn, getattr(mod, attr), id=f"{mod_name}.{fn.__name__}"))
    return out


@pytest.fixture(scope="session")
def folders(root):
    """The small scale as is, and the dirty copy without passengers whose two
    different latest versions share one recorded_at: which of them is kept is
    left open, so they are not compared."""
    untied = tempfile.mkdtemp(prefix="untied-")
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "odd", "*.parquet")):
        name = os.path.basename(path)
        target = os.path.join(untied, name)
        if name == "manifest.parquet":
            con.execute(f"""COPY (
                WITH d AS (SELECT DISTINCT * FROM read_parquet('{path}')),
                m AS (SELECT passenger_id, max(recorded_at) AS mr FROM d GROUP BY 1),
                tied AS (SELECT d.passenger_id FROM d JOIN m ON d.passenger_id = m.passenger_id
                         AND d.recorded_at = m.mr GROUP BY 1 HAVING count(*) > 1)
                SELECT * FROM read_parquet('{path}') WHERE passenger_id NOT IN (SELECT passenger_id FROM tied)
            ) TO '{target}' (FORMAT PARQUET)""")
        else:
            con.execute(f"COPY (SELECT * FROM read_parquet('{path}')) TO '{target}' (FORMAT PARQUET)")
    return {"sf0.001": os.path.join(root, "sf0.001"), "odd": untied}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod_name,fn,sql", _cases())
def test_query_matches_reference_sql(spark, folders, folder, mod_name, fn, sql):
    source = folders[folder]
    assert_same(fn(spark, source), duckdb_result(source, sql), rel=1e-8, abs_tol=1e-9)
