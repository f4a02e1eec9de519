"""The quality gate: all checks over one set of stored tables, with a report."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.jobs import common, quality
from flightmart.plans.flights import core_flights, stg_flights
from flightmart.plans.warehouse import materialize

CHECKS = {check.__name__: check for check in (
    quality.check_equal_rowcount, quality.check_fewer_rows_than, quality.check_equality, quality.check_expression_is_true,
    quality.check_recency, quality.check_at_least_one, quality.check_not_constant, quality.check_not_empty_string,
    quality.check_cardinality_equality, quality.check_not_null_proportion, quality.check_not_accepted_values, quality.check_relationships_where,
    quality.check_mutually_exclusive_ranges, quality.check_sequential_values, quality.check_unique_combination_of_columns, quality.check_accepted_range,
)}

#: How bad a check's rows are, where that is not their number.  Both row counts return groups that pass, and a set difference also weighs its two sides.
FAILURES = {
    "check_equal_rowcount": "coalesce(sum(diff_count), 0)",
    "check_fewer_rows_than": "coalesce(sum(row_count_delta), 0)",
    "check_equality": "count(*) + abs(coalesce(sum(CASE which_diff WHEN 'a_minus_b' THEN 1 WHEN 'b_minus_a' THEN -1 END), 0))",
}
REPORT = "check_name string, num_failures long, passed boolean"


def run_checks(spark: SparkSession, checks: dict[str, Callable[[], DataFrame]], failures: dict[str, str | Column], out_dir: str, at_once: int = 4) -> DataFrame:
    """Run every check, keep the rows it returns as ``<out_dir>/<name>``, and store and return the report.

    ``failures`` has SQL over a check's rows where their number is not its result.  A check that cannot be run is logged, has no number of
    failures and does not pass; the others go on.  Several run at once, so that small ones do not wait for large ones.
    """
    def run(name: str) -> tuple[str, int | None, bool]:
        try:
            rows = materialize(checks[name](), name, target=f"{out_dir}/{name}")
            found = rows.agg(F.expr(failures.get(name, "count(*)")).cast("long")).first()[0]
        except PySparkException:
            logging.getLogger(__name__).exception("%s could not be run", name)
            return name, None, False
        return name, found, found == 0

    with ThreadPoolExecutor(at_once) as pool:
        report = spark.createDataFrame(list(pool.map(run, checks)), REPORT)
    return materialize(report, "report", target=f"{out_dir}/report")


def warehouse_quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sixteen checks over the flight tables and report how many failures each has.

    The fact table, the staging view and the core table are built and stored once, and all checks read them there.
    """
    root = common.job_dir(spark, "warehouse_quality_gate")
    tables = common.BuiltTables(tables_dir)
    tables.facts = materialize(common.flights_data(spark, tables_dir), "facts", target=f"{root}/flights_data")
    tables.staged = materialize(stg_flights(tables.facts), "staged", target=f"{root}/stg_flights")
    tables.core = materialize(core_flights(tables.staged, common.airport_codes(spark, tables_dir)), "core", target=f"{root}/core_flights")
    return run_checks(spark, {name: lambda check=check: check(spark, tables) for name, check in CHECKS.items()}, FAILURES, f"{root}/checks")


WAREHOUSE_QUALITY_GATE_SQL = "SELECT *, num_failures = 0 AS passed FROM (" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS check_name, CAST({FAILURES.get(name, 'count(*)')} AS BIGINT) AS num_failures FROM ({getattr(quality, name.upper() + '_SQL')})"
    for name in CHECKS) + ")"
