"""Company names for requests, through the company id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import Lookup, broadcast_if_small, cached_lookup

# The lookup is a reference table; above this many ids the join shuffles instead.
MAX_BROADCAST_COMPANIES = 5_000_000


def company_lookup(companies: DataFrame) -> DataFrame:
    """One name per company id: the smallest non-null name (byte order), null if none.

    Ids listed several times would otherwise multiply every request that joins them.
    """
    return companies.groupBy("cik").agg(F.min("name").alias("company"))


def enrich_company(
    df: DataFrame,
    companies: DataFrame,
    dedupe: bool = True,
    max_broadcast_rows: int | None = MAX_BROADCAST_COMPANIES,
) -> DataFrame:
    """Left-join the company name on the exact ``cik`` text; a null or unlisted cik gets null.

    With ``dedupe=False`` every listing of an id yields its own row, reproducing
    a plain join against a lookup whose ids repeat.
    """
    lookup = company_lookup(companies) if dedupe else companies.select("cik", F.col("name").alias("company"))
    if max_broadcast_rows is not None:
        lookup = broadcast_if_small(lookup, max_broadcast_rows)
    return df.join(lookup, "cik", "left")


def prepared_company_lookup(companies: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_COMPANIES) -> Lookup:
    """The deduplicated lookup, cached, size-checked and hinted once, for reuse across jobs or micro-batches."""
    return cached_lookup(company_lookup(companies), max_broadcast_rows)
