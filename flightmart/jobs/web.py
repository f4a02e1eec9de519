"""URL part jobs over the table of raw web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightmart.functions import get_url_host, get_url_parameter, get_url_path
from flightmart.jobs import common


def page_url_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host of each page URL."""
    return common.pages(spark, tables_dir).select("page_id", get_url_host("url").alias("url_host"))


PAGE_URL_HOSTS_SQL = """SELECT page_id, split_part(split_part(
  replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS url_host
FROM pages"""


def page_url_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Path of each page URL, without leading slash and query."""
    return common.pages(spark, tables_dir).select("page_id", get_url_path("url").alias("url_path"))


PAGE_URL_PATHS_SQL = """SELECT page_id, CASE
  WHEN s IS NULL THEN NULL
  WHEN strpos(s, '/') > 0 THEN split_part(substr(s, strpos(s, '/') + 1), '?', 1)
  WHEN strpos(s, '?') > 0 THEN ''
  ELSE s END AS url_path
FROM (SELECT page_id, replace(replace(url, 'http://', ''), 'https://', '') AS s FROM pages)"""


def page_url_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the 'page' and 'source' query parameters of each page URL."""
    return common.pages(spark, tables_dir).select(
        "page_id", get_url_parameter("url", "page").alias("page_param"),
        get_url_parameter("url", "source").alias("source_param"))


PAGE_URL_PARAMETERS_SQL = """SELECT page_id,
  CASE WHEN strpos(url, 'page=') > 0 THEN nullif(split_part(substr(url, strpos(url, 'page=') + 5), '&', 1), '') END AS page_param,
  CASE WHEN strpos(url, 'source=') > 0 THEN nullif(split_part(substr(url, strpos(url, 'source=') + 7), '&', 1), '') END AS source_param
FROM pages"""
