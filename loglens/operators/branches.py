"""Bank branches per company and state (the company-relations panel)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Characters treated as surrounding white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def normalize_label(c: Column) -> Column:
    """Labels compared without case or surrounding white space."""
    return F.upper(F.trim(c, F.lit(WHITE_SPACE)))


def branches_by_state(branches: DataFrame, company: str | None = None) -> DataFrame:
    """Distinct branch names per (company, state) after normalising both labels.

    Repeated rows count once; null company or state is a value of its own.
    """
    rows = branches.select(
        normalize_label(F.col("company")).alias("company"),
        normalize_label(F.col("state")).alias("state"),
        "bname",
    )
    if company is not None:
        rows = rows.where(F.col("company") == normalize_label(F.lit(company)))
    return rows.groupBy("company", "state").agg(F.count_distinct("bname").cast("bigint").alias("n_branches"))
