"""Surrogate keys: a hash of several columns, stable across engines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a surrogate key, so that NULL and '' differ.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def generate_surrogate_key(columns: Sequence[Column | str], nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-'.

    NULL becomes ``NULL_KEY_TEXT`` (or '' with ``nulls_as_empty``).  The key is
    deterministic, not unique: equal inputs give equal keys.
    """
    if not columns:
        raise ValueError("generate_surrogate_key needs at least one column")
    filler = F.lit("" if nulls_as_empty else NULL_KEY_TEXT)
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), filler) for c in columns]
    return F.md5(F.concat_ws("-", *parts))
