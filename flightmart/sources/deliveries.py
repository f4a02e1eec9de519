"""Flight files delivered as text: CSV whose whole content stands in a column, one row per file.

Landing zones and message queues often hand files over like this.  Every line is a record and is parsed on its own, so the
records of a file spread over the cluster once its text is cut into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.schemas import RAW_INT_COLUMNS, SOURCE_COLUMNS

FILE_COLUMNS = ["file_id", "file_name", "file_year"]


def file_lines(files: DataFrame) -> DataFrame:
    """Rows (file_id, file_name, file_year, line, n_fields) of every line but the header and blank ones.

    Lines end with LF or CRLF.  A comma within double quotes is text; so is a doubled quote, which leaves the count of fields as it is.
    """
    lines = files.select(*FILE_COLUMNS, F.posexplode(F.split("content", r"\r?\n")).alias("at", "line")).where("at > 0 and trim(line) != ''")
    outside = F.regexp_replace("line", '"[^"]*"', "")
    return lines.select(*FILE_COLUMNS, "line", (F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit(""))) + 1).alias("n_fields"))


def read_flight_files(files: DataFrame) -> DataFrame:
    """The flight records of delivered files: the 29 source columns, then file_id, file_name and file_year.

    A record with fewer values lacks the last ones; those with more are left to :func:`overlong_records`.
    """
    record = F.from_csv("line", F.lit(", ".join(f"{name} string" for name in SOURCE_COLUMNS)), {"escape": '"', "maxCharsPerColumn": "-1"})
    records = file_lines(files).where(F.col("n_fields") <= len(SOURCE_COLUMNS)).select(record.alias("record"), *FILE_COLUMNS)
    values = (F.col(f"record.{name}") for name in SOURCE_COLUMNS)
    return records.select(*((v.try_cast("int") if name in RAW_INT_COLUMNS else v).alias(name) for name, v in zip(SOURCE_COLUMNS, values)), *FILE_COLUMNS)


def overlong_records(files: DataFrame) -> DataFrame:
    """Lines with more values than the header has names, as they are, with the file that each came in."""
    return file_lines(files).where(F.col("n_fields") > len(SOURCE_COLUMNS))
