"""Writing tables that keep each value of a column in a folder of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Folders that a task writes to at the same time.
OPEN_FOLDERS = 32


def write_folders(df: DataFrame, target: str, column: str, only_found: bool = False) -> None:
    """Replace the table at ``target``, or with ``only_found`` just the folders that ``df`` has rows for.

    Spark would sort each task's rows by ``column`` first and so hold the whole input split in memory, or spill it.  Tasks write to
    several folders at once instead and hold encoded rows only; a task that meets more than ``OPEN_FOLDERS`` sorts what is left.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, OPEN_FOLDERS)
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if only_found else "static").partitionBy(column).parquet(target)
    finally:
        conf.set(setting, before)
