"""Text expressions for company ids and archive names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_cik(cik: Column | str) -> Column:
    """Drop one trailing '.0' from a company id written as a float ('1200.0' -> '1200')."""
    cik = _col(cik)
    return F.when(cik.endswith(".0"), F.substring(cik, F.lit(1), F.length(cik) - 2)).otherwise(cik)


def archive_member_name(url: Column | str) -> Column:
    """The CSV member inside a log archive: base name of the url before its first '.', plus '.csv'."""
    base = F.substring_index(_col(url), "/", -1)
    return F.concat(F.substring_index(base, ".", 1), F.lit(".csv"))
