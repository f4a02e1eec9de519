"""Flight files delivered as text: parsing against Python's csv module, and loads against full rebuilds."""

import csv
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightmart.plans import deliveries
from flightmart.plans.flights import carrier_lookup, core_flights, enrich_flights, stg_flights
from flightmart.plans.warehouse import build_warehouse
from flightmart.schemas import RAW_INT_COLUMNS, RAW_SCHEMA, SOURCE_COLUMNS
from flightmart.sources.deliveries import overlong_records, read_flight_files

FILES = "file_id long, file_name string, file_year int, content string"
TABLES = ["core_flights", "dim_airports", "dim_carriers", "dim_dates", "fact_departures_yearly", "fact_departures_by_airport_year",
          "fact_departure_delays_by_airport", "fact_delays_by_flight_num", "fact_most_departures_airport"]


def records_of(files):
    """The records of (file_year, content) pairs and those with too many values, one by one."""
    kept, overlong = [], []
    for year, content in files:
        for values in csv.reader(content.replace("\r\n", "\n").split("\n")[1:]):
            if len(values) > len(SOURCE_COLUMNS):
                overlong.append(values)
            elif "".join(values).strip() or len(values) > 1:
                values = [v or None for v in values] + [None] * (len(SOURCE_COLUMNS) - len(values))
                kept.append([int(v) if v and n in RAW_INT_COLUMNS else v for n, v in zip(SOURCE_COLUMNS, values)] + [year])
    return kept, overlong


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def lookups(spark, tiny_dir):
    return [spark.read.parquet(os.path.join(tiny_dir, f"{name}.parquet")) for name in ("carrier_codes", "airport_codes")]


@pytest.fixture(scope="module")
def files(spark, tiny_dir):
    return spark.read.parquet(os.path.join(tiny_dir, "flight_files.parquet"))


def test_odd_files(spark):
    """Made-up files with quotes, both line ends, short and long records, blank lines, and no record at all."""
    header = ",".join(SOURCE_COLUMNS)
    long_tail = ",".join("x" * 28)
    contents = [
        f'{header}\r\n2001,1,2,"3","7,41","a ""b"" , c"\r\n\r\n2001,1\r\n', f"{header}\n2002,x, y \n  \n2002,{long_tail},", f"{header}", f"{header}\n", "",
        f'{header}\n2003,{long_tail},"a,b"\n2003,{long_tail}',
    ]
    rows = spark.createDataFrame([(i, f"{i}.csv", 2000 + i, c) for i, c in enumerate(contents)], FILES)
    found = sorted((tuple(v for v in r if v is not None) for r in read_flight_files(rows).collect()), key=str)
    # A number column holds no text, so seven of the last record's values are lost.
    assert found == sorted([(2001, 1, 2, 3, "7,41", 'a "b" , c', 0, "0.csv", 2000), (2001, 1, 0, "0.csv", 2000), (2002, 1, "1.csv", 2001), (2003, *"x" * 22, 5, "5.csv", 2005)], key=str)
    assert [r.file_name for r in overlong_records(rows).orderBy("file_name").collect()] == ["1.csv", "5.csv"]


def test_core_from_files_equals_core_from_the_same_records(spark, files, lookups, tmp_path):
    carriers, airports = lookups
    found = deliveries.core_flights_from_files(spark, files, carrier_lookup(carriers), airports, str(tmp_path))
    kept, overlong = records_of([(r.file_year, r.content) for r in files.collect()])
    table = spark.createDataFrame(kept, RAW_SCHEMA)
    want = core_flights(stg_flights(enrich_flights(table, carrier_lookup(carriers))), airports)
    assert multiset(found) == multiset(want) and found.columns == want.columns and found.count() > 0
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine.count() == len(overlong) > 0 and quarantine.where("file_name is null").count() == 0
    assert spark.read.parquet(str(tmp_path / "staged")).where("is_marker is null").count() == len(kept)


def month_files(root):
    return {os.path.relpath(p, root) for table in ("flights_data", "core_flights") for p in glob.glob(f"{root}/{table}/*/*.parquet")}


@pytest.fixture(scope="module")
def rebuilt(spark, tiny_dir, files, lookups, tmp_path_factory):
    """A warehouse built at once from the flight records and the files of 2007."""
    raw = spark.read.parquet(os.path.join(tiny_dir, "flight_records.parquet"))
    root = str(tmp_path_factory.mktemp("rebuilt"))
    delivered = read_flight_files(files.where("file_year = 2007")).select(raw.columns)
    build_warehouse(spark, raw.unionByName(delivered), *lookups, root)
    return raw, root


@pytest.mark.parametrize("stopped_at", [None, "write_partitioned", "replace_months", "store_marts"])
def test_a_load_equals_a_rebuild_wherever_it_was_stopped(spark, files, lookups, rebuilt, tmp_path, monkeypatch, stopped_at):
    raw, want = rebuilt
    root = str(tmp_path)
    build_warehouse(spark, raw, *lookups, root)
    before, rows_before = month_files(root), {r.FlightMonth: r["count"] for r in spark.read.parquet(f"{root}/flights_data").groupBy("FlightMonth").count().collect()}
    warehouse = deliveries.Warehouse(spark, root, carrier_lookup(lookups[0]), lookups[1])
    delivery = files.where("file_year = 2007")
    if stopped_at:
        def stop(*args):
            raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(deliveries, stopped_at, stop)
            warehouse.load_files(delivery)
    report = warehouse.load_files(delivery).collect()
    assert all(r.rows_before == rows_before.get(r.flight_month, 0) and r.rows_before + r.rows_added == r.rows_after for r in report)
    untouched = [f"={r.flight_month}/" for r in report if not r.rows_added]
    assert untouched and sum(r.rows_added for r in report) > 0
    assert {f for f in before if any(m in f for m in untouched)} <= month_files(root)
    again = warehouse.load_files(delivery).collect()
    assert not any(r.rows_added for r in again) and {(r.flight_month, r.rows_after, r.core_rows_after) for r in again} == {(r.flight_month, r.rows_after, r.core_rows_after) for r in report}
    for table in ["flights_data", *TABLES]:
        got, full = (spark.read.parquet(f"{r}/{table}") for r in (root, want))
        assert multiset(got.select(sorted(got.columns))) == multiset(full.select(sorted(full.columns))), table
