"""Mix sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target weight over its present
share.  A document is repeated a Poisson number of times with that mean, drawn
by inverting the distribution at a hash of its id, so the mixture is
reproducible, needs no coordination, and a rate of 0.3 or 2.5 is met on average.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import broadcast_if_small, cut_lineage

#: A larger rate is drawn as a sum of several draws with equal rates, which is the same distribution.
LARGEST_RATE = 32
#: Counts in the inverse table; at the largest rate, more than this have a probability under 1e-40.
MOST_COUNTS = 150
#: Rows of the inverse table (about 1 kB each) that are broadcast; with more sources the join is shuffled.
BROADCAST_SOURCES = 5_000


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5) -> DataFrame:
    """Mean repetition rate of each source, so that the mixture has as many documents as ``docs``.

    ``weights`` has columns source and weight (not normalised; missing, null and
    negative weights are 0).  Without it, a source weighs its number of documents to
    the given ``power``: 1 changes nothing, 0 makes all sources equal.  Columns: source, rate.
    """
    sizes = docs.groupBy("source").agg(F.count(F.lit(1)).alias("_n"))
    if weights is None:
        weighted = sizes.withColumn("_w", F.pow("_n", F.lit(float(power))))
    else:
        given = weights.groupBy(F.col("source").alias("_s")).agg(F.sum("weight").cast("double").alias("_w"))
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("_s")), "left").withColumn(
            "_w", F.greatest(F.coalesce("_w", F.lit(0.0)), F.lit(0.0)))
    weighted = cut_lineage(weighted)
    total = weighted.agg(F.sum("_n").alias("n"), F.sum("_w").alias("w")).first()
    scale = total["n"] / total["w"] if total["w"] else 0.0
    return weighted.select("source", (F.col("_w") / F.col("_n") * F.lit(scale)).alias("rate"))


def _inverse_tables(rates: DataFrame) -> DataFrame:
    """Per source: the number of draws, and the cumulative probabilities of 0, 1, 2, ... at one draw's rate."""
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_RATE), F.lit(1)).cast("int")
    each = rates.where("rate > 0").select("source", draws.alias("_draws"), (F.col("rate") / draws).alias("_mean"))
    counts = each.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(MOST_COUNTS))))
    upto = Window.partitionBy("source").orderBy("_k")
    log_factorial = F.sum(F.when(F.col("_k") > 0, F.log(F.col("_k").cast("double"))).otherwise(0.0)).over(upto)
    chance = counts.withColumn("_p", F.exp(F.col("_k") * F.log("_mean") - F.col("_mean") - log_factorial))
    summed = chance.withColumn("_upto", F.sum("_p").over(upto))
    return summed.groupBy(F.col("source").alias("_source"), "_draws").agg(F.sort_array(F.collect_list("_upto")).alias("_cumulated"))


def _uniform(seed: int, *key: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each document a Poisson number of times with its source's mean rate, in random order.

    All columns of ``docs`` come back, and repetition (1, 2, ...), which replaces a
    column of that name.  Documents drawn 0 times are absent, as are those of sources
    without a positive rate.  A null source is a source like any other.  Rows that are
    repeated in ``docs`` are drawn alike; a row without an id is drawn by its text.
    The order is random over the whole result: rows are dealt to partitions and
    sorted there by a hash.  An empty table gives an empty result.
    """
    own = [c for c in docs.columns if c.lower() != "repetition"]
    tables = broadcast_if_small(cut_lineage(_inverse_tables(rates)), BROADCAST_SOURCES)
    identity = (F.col("doc_id"), F.when(F.col("doc_id").isNull(), F.col("text")))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("_draws")),
        F.lit(0),
        lambda total, nth: total + F.size(F.filter("_cumulated", lambda c: c <= _uniform(seed, nth, *identity))),
    )
    repeated = (
        docs.select(*own)
        .join(tables, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_times", drawn)
        .where("_times > 0")
        .select(*own, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("repetition"))
    )
    place = F.xxhash64(F.lit(seed + 1), F.col("repetition"), *identity)
    return repeated.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place")
