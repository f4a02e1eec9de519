import glob
import os
import tempfile
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flightmart.jobs import common
from flightmart.operators.graph import pagerank
from flightmart.plans.flights import carrier_lookup, enrich_flights
from flightmart.plans.warehouse import build_warehouse, read_flight_facts, write_partitioned
from flightmart.schemas import STAGED_COLUMNS
from flightmart.sources import staging
from flightmart.sources.files import read_flights_csv, read_table
from flightmart.sources.folders import write_folders
from flightmart.streaming.staging import stream_stage_flights


def fresh(parent):
    return tempfile.mkdtemp(dir=parent)


def test_stage_year_replaces_only_that_year(spark, tiny_dir, scratch_dir):
    out = os.path.join(fresh(scratch_dir), "staged")
    raw = common.flight_records(spark, tiny_dir)
    staging.backfill_years(spark, raw, out, 1990, 1992)
    before = {y: staging.read_staged(spark, out, y, y).count() for y in (1990, 1991, 1992)}
    staged = staging.stage_year(spark, raw, out, 1991)
    again = staging.stage_year(spark, raw, out, 1991)
    assert staged.columns == STAGED_COLUMNS
    assert again.count() == raw.where("file_year = 1991").count() == before[1991]
    assert {y: staging.read_staged(spark, out, y, y).count() for y in (1990, 1991, 1992)} == before


def test_stage_fails_without_a_column_to_drop(spark, tiny_dir, scratch_dir):
    raw = common.flight_records(spark, tiny_dir).drop("TaxiIn")
    with pytest.raises(ValueError):
        staging.stage_year(spark, raw, os.path.join(fresh(scratch_dir), "staged"), 1991)


def test_backfill_restart_gives_one_copy(spark, tiny_dir, scratch_dir):
    out = os.path.join(fresh(scratch_dir), "staged")
    raw = common.flight_records(spark, tiny_dir)
    staging.backfill_years(spark, raw, out, 1990, 1991)
    result = staging.backfill_years(spark, raw, out, 1990, 1993)
    assert result.count() == raw.where("file_year between 1990 and 1993").count()


def test_stream_restart_is_exactly_once(spark, tiny_dir, scratch_dir):
    root = fresh(scratch_dir)
    source = os.path.join(tiny_dir, "flight_record[s].parquet")
    first = stream_stage_flights(spark, source, os.path.join(root, "out"), os.path.join(root, "ck"), base_path=tiny_dir)
    n = first.count()
    second = stream_stage_flights(spark, source, os.path.join(root, "out"), os.path.join(root, "ck"),
                                  base_path=tiny_dir)
    assert n == second.count() == common.flight_records(spark, tiny_dir).count()


def test_csv_reader_binds_by_header_name(spark, scratch_dir):
    path = os.path.join(fresh(scratch_dir), "1999.csv")
    header = ",".join(["", *reversed(STAGED_COLUMNS)])
    values = {c: "1" for c in STAGED_COLUMNS}
    values.update({"DepTime": "741.0", "UniqueCarrier": "AA", "Origin": "NA", "TailNum": "N1"})
    with open(path, "w") as fh:
        fh.write(header + "\n" + ",".join(["0", *[values[c] for c in reversed(STAGED_COLUMNS)]]) + "\n")
    row = read_flights_csv(spark, path).first()
    assert row["DepTime"] == "741.0" and row["UniqueCarrier"] == "AA" and row["Year"] == 1 and row["TailNum"] == "N1"


def test_fact_table_layout_and_pruned_scan(spark, tiny_dir, scratch_dir):
    target = os.path.join(fresh(scratch_dir), "flights_data")
    facts = enrich_flights(common.flight_records(spark, tiny_dir), carrier_lookup(common.carrier_codes(spark, tiny_dir)))
    write_partitioned(facts, target)
    assert glob.glob(os.path.join(target, "FlightMonth=1999-01-01", "*.parquet"))
    stored = read_flight_facts(spark, target)
    assert stored.count() == facts.count()
    for f in glob.glob(os.path.join(target, "FlightMonth=1999-01-01", "*.parquet"))[:3]:
        origins = [r[0] for r in spark.read.parquet(f).select("Origin").collect()]
        assert origins == sorted(origins, key=lambda o: (o is not None, o))
    scan = read_table(spark, target, "1999-01-01", "1999-01-31", ["XXX"])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(FlightMonth" in plan and "PushedFilters: [" in plan and "Origin" in plan


def test_build_warehouse_rerun_replaces_tables(spark, tiny_dir, scratch_dir):
    out = fresh(scratch_dir)
    args = (common.flight_records(spark, tiny_dir), common.carrier_codes(spark, tiny_dir),
            common.airport_codes(spark, tiny_dir))
    first = {r[0]: r[1] for r in build_warehouse(spark, *args, out).collect()}
    second = {r[0]: r[1] for r in build_warehouse(spark, *args, out).collect()}
    assert first == second and len(first) == 10
    assert first["core_flights"] == common.core(spark, tiny_dir).count()


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("c", "d", 1), ("e", "a", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["score"] for r in pagerank(df).collect()}
    nodes = sorted(got)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, c in edges:
        w[idx[s], idx[d]] += c
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * (p.T @ r + r[out == 0].sum() / n)
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) / r[idx[v]] < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_lookups_are_broadcast_and_no_python_runs(spark, tiny_dir):
    plan = common.core(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    counts = common.flight_records(spark, tiny_dir).groupBy("Origin").count()
    assert "partial_count" in counts._jdf.queryExecution().executedPlan().toString()


def test_approximate_percentiles_are_within_one_percent(spark, tiny_dir):
    from flightmart.plans.reports import delay_percentiles_by_airport

    core = common.core(spark, tiny_dir)
    got = {r[0]: r for r in delay_percentiles_by_airport(core).collect()}
    values = {}
    for origin, delay in core.where(F.col("dep_delay").isNotNull()).select("origin", "dep_delay").collect():
        values.setdefault(origin, []).append(delay)
    for origin, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[origin]
        assert row["num_flights"] == n
        for q, col in ((0.5, "p50_dep_delay"), (0.9, "p90_dep_delay")):
            exact_rank = int(np.ceil(q * n))
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert any(abs(rk - exact_rank) <= slack for rk in ranks)


def test_folders_are_written_while_a_task_still_reads(spark, scratch_dir):
    target = os.path.join(fresh(scratch_dir), "years")

    def written():
        return any(name.endswith(".parquet") for _, _, names in os.walk(target) for name in names)

    def rows(_):
        yield pd.DataFrame({"found": False, "year": np.arange(200_000) % 3})
        # A task that sorts its rows first writes nothing before it has read the last one.
        for _ in range(100):
            if written():
                break
            time.sleep(0.1)
        yield pd.DataFrame({"found": [written()], "year": [3]})

    write_folders(spark.range(1, numPartitions=1).mapInPandas(rows, "found boolean, year int"), target, "year")
    stored = spark.read.parquet(target)
    assert stored.where("year = 3").first().found
    assert sorted(tuple(r) for r in stored.groupBy("year").count().collect()) == [(0, 66667), (1, 66667), (2, 66666), (3, 1)]
    write_folders(spark.sql("SELECT true AS found, 1 AS year"), target, "year", only_found=True)
    assert sorted(tuple(r) for r in spark.read.parquet(target).groupBy("year").count().collect()) == [(0, 66667), (1, 1), (2, 66666), (3, 1)]


def test_derived_columns_are_added_after_rows_are_spread_by_month(spark, tiny_dir):
    facts = enrich_flights(common.flight_records(spark, tiny_dir), carrier_lookup(common.carrier_codes(spark, tiny_dir)), by_month=True)
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    spread = plan[plan.index("RepartitionByExpression"):]
    assert "AS DepTimeFormatted" in plan and "AS DepTimeFormatted" not in spread
    plain = enrich_flights(common.flight_records(spark, tiny_dir), carrier_lookup(common.carrier_codes(spark, tiny_dir)))
    assert facts.exceptAll(plain).isEmpty() and facts.count() == plain.count()
