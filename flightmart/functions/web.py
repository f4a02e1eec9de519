"""URL parts cut as plain text, for tables of page addresses.

These work on the text only: no decoding, no lower-casing, and a fragment
stays attached to whatever part it follows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes removed before a host is taken (every occurrence is removed).
HOST_SCHEMES = ["android-app://", "http://", "https://"]
# Scheme prefixes removed before a path is taken.
PATH_SCHEMES = ["http://", "https://"]


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column, schemes) -> Column:
    for s in schemes:
        c = F.replace(c, F.lit(s), F.lit(""))
    return c


def get_url_host(url: Column | str) -> Column:
    """Host of the URL: schemes removed, cut at the first '/' and then at the first '?'."""
    s = _strip(_col(url), HOST_SCHEMES)
    return F.split_part(F.split_part(s, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def get_url_path(url: Column | str) -> Column:
    """Path of the URL without its leading '/', query removed.

    With no '/' the text before a '?' is not a path, so the result is '' when a
    '?' occurs and the whole text otherwise (a bare host is its own path).
    """
    s = _strip(_col(url), PATH_SCHEMES)
    slash = F.instr(s, "/")
    after = F.when(slash > 0, s.substr(slash + 1, F.length(s))).otherwise(s)
    cut = F.when(F.instr(after, "?") > 0, F.split_part(after, F.lit("?"), F.lit(1))).otherwise(after)
    return F.when((slash == 0) & (F.instr(s, "?") > 0), F.lit("")).otherwise(cut)


def get_url_parameter(url: Column | str, name: str) -> Column:
    """Value after the first '<name>=' in the URL up to the next '&'; NULL when absent or empty."""
    u = _col(url)
    rest = u.substr(F.instr(u, name + "=") + len(name) + 1, F.length(u))
    value = F.split_part(rest, F.lit("&"), F.lit(1))
    return F.when(F.instr(u, name + "=") > 0, F.nullif(value, F.lit("")))
