"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``:
``flight_records`` (the delivered yearly flight rows), ``carrier_codes``,
``airport_codes``, ``plane_data`` and ``pages``.  Jobs that store tables write
under the session's warehouse folder (see :mod:`flightmart.session`).

Several modules also hold SQL constants that state the same results over the
same tables for an independent engine; the test suite compares both.
"""
