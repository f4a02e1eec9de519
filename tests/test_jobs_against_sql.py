"""Every job that has a SQL restatement must return the same rows as DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from flightmart.jobs import connections, gate, load, model, quality, reports, tables, web

MODULES = [connections, gate, model, reports, load, quality, tables, web]
TABLES = ["flight_records", "carrier_codes", "airport_codes", "plane_data", "pages"]


def _jobs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                if hasattr(mod, name):
                    out.append(pytest.param(mod, name, id=f"{mod.__name__.rsplit('.', 1)[1]}.{name}"))
    return out


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", _jobs())
def test_job_matches_sql(spark, data_root, folder_name, mod, name):
    folder = os.path.join(data_root, folder_name)
    df = getattr(mod, name)(spark, folder)
    got = Counter(repr(tuple(_norm(x) for x in r)) for r in df.collect())
    cur = _duck(folder).execute(getattr(mod, name.upper() + "_SQL"))
    want = Counter(repr(tuple(_norm(x) for x in r)) for r in cur.fetchall())
    assert [d[0] for d in cur.description] == df.columns
    assert got == want
