"""What single clients do: visits, steps between companies, and the filings they read.

A client is an address as given in the log, as a masked network mixes many.
``requests`` has columns client, ts, cik and, where stated, more.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import cut_lineage

#: A client that is silent for longer than this has left.
PAUSE = dt.timedelta(minutes=30)
#: Steps of the company ranks that are planned together; the lineage is cut after them.
STEPS_PER_ROUND = 8


def _visit_of_each_second(active: DataFrame, pause: dt.timedelta) -> DataFrame:
    """Columns client, ts and start: every second in which a client was active, with the start of the visit it belongs to."""
    in_time = Window.partitionBy("client").orderBy("ts")
    opens = F.coalesce(F.col("ts") > F.lag("ts").over(in_time) + F.lit(pause), F.lit(True))
    return (
        active.select("client", "ts").distinct()
        .withColumn("opened", F.when(opens, F.col("ts")))
        .select("client", "ts", F.max("opened").over(in_time).alias("start"))
    )


def client_sessions(requests: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """Each client's requests as visits, which end where more than ``pause`` passes without a request.

    Rows without client or time are left out.  Columns: ip, start, end, req_count
    (repeated rows too), n_companies (distinct ids).

    Visits are found on the seconds in which a client was active, which the log's time
    span bounds however many requests a client makes.
    """
    active = requests.where("client IS NOT NULL AND ts IS NOT NULL")
    counted = active.groupBy("client", "ts", "cik").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.join(_visit_of_each_second(counted, pause), ["client", "ts"])
        .groupBy(F.col("client").alias("ip"), "start")
        .agg(F.max("ts").alias("end"), F.sum("n").alias("req_count"), F.count_distinct("cik").alias("n_companies"))
    )


def peak_clients_per_day(requests: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """The most clients present in one second of each day, and the first such second: day, peak_clients, peak_at.

    A client is present from the first to the last request of a visit, both seconds included; a
    visit over midnight counts on both days.  Rows without client or time are left out.

    Arrivals and departures are added up for each second before they are put in order, so
    a task sorts the seconds of one day, however many visits there are.
    """
    active = requests.where("client IS NOT NULL AND ts IS NOT NULL")
    visits = _visit_of_each_second(active, pause).groupBy("client", "start").agg(F.max("ts").alias("end"))
    by_day = visits.select("start", "end", F.explode(F.sequence(F.to_date("start"), F.to_date("end"))).alias("day"))
    midnight = F.col("day").cast("timestamp")
    arrival = F.struct(F.greatest("start", midnight).alias("at"), F.lit(1).alias("change"))
    departure = F.struct((F.col("end") + F.lit(dt.timedelta(seconds=1))).alias("at"), F.lit(-1).alias("change"))
    changes = by_day.select("day", F.inline(F.array(arrival, departure))).groupBy("day", "at").agg(F.sum("change").alias("change"))
    # Who leaves after midnight leaves behind all seconds of the day.
    present = changes.where(F.to_date("at") == F.col("day")).withColumn(
        "present", F.sum("change").over(Window.partitionBy("day").orderBy("at")))
    best = present.groupBy("day").agg(F.max(F.struct("present", (-F.unix_seconds("at")).alias("before"))).alias("best"))
    return best.select("day", F.col("best.present").alias("peak_clients"), F.timestamp_seconds(-F.col("best.before")).alias("peak_at"))


def visit_sequences(requests: DataFrame, min_share: Decimal = Decimal("0.0002"), pause: dt.timedelta = PAUSE) -> DataFrame:
    """Sequences of two or more companies that many visits share: companies (in order), n_visits.

    A visit's companies are in the order of its first request for each, within a second by id.  It
    contains a sequence whose companies it has in the same order, whatever lies between.  A
    sequence counts from ``min_share`` of all visits on, and from two visits.  Needs column crawler;
    crawlers' requests and rows without client, time or company are left out.
    """
    people = requests.where("client IS NOT NULL AND ts IS NOT NULL AND cik IS NOT NULL AND NOT coalesce(crawler, false)")
    clicks = people.select("client", "ts", "cik").distinct()
    firsts = clicks.join(_visit_of_each_second(clicks, pause), ["client", "ts"]).groupBy("client", "start", "cik").agg(F.min("ts").alias("ts"))
    ordered = F.array_sort(F.collect_list(F.struct("ts", "cik")))
    visits = cut_lineage(firsts.groupBy("client", "start").agg(F.transform(ordered, lambda x: F.array(x["cik"])).alias("sequence")).select("sequence"))
    enough = max(2, math.ceil(min_share * visits.count()))
    several = visits.where(F.size("sequence") > 1)
    n = several.count()
    if n < enough:
        return requests.sparkSession.createDataFrame([], "companies array<string>, n_visits long")
    # Half a visit less, so that rounding the share up again gives the same number.
    miner = PrefixSpan(minSupport=(enough - 0.5) / n, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(several).where(F.size("sequence") > 1)
    return found.select(F.flatten("sequence").alias("companies"), F.col("freq").alias("n_visits"))


def company_rank(steps: DataFrame, damping: float = 0.85, precision: float = 1e-10) -> DataFrame:
    """PageRank of companies over the steps between them: cik, rank; ranks sum to 1.

    ``steps`` has from_cik, to_cik and n_steps.  A company passes its rank on by the shares of
    its steps; one that no step leaves passes it on to all alike.

    Ranks are in proportion to the sum of what one unit at every company passes on over 0, 1, 2, ...
    steps, ranks that end at a company without steps left aside, as what they pass on to all changes all ranks by one factor.  The
    sum ends where the rest is below ``precision`` of it.
    """
    leaving = steps.groupBy("from_cik").agg(F.sum("n_steps").alias("n"))
    shares = steps.join(leaving, "from_cik").select(
        F.col("from_cik").alias("cik"), F.struct("to_cik", (F.col("n_steps") / F.col("n") * damping).alias("share")).alias("follower"))
    # One row for each company, with those that follow it: at most as many as there are companies.
    followers = cut_lineage(shares.groupBy("cik").agg(F.collect_list("follower").alias("followers")))
    companies = followers.select("cik").union(followers.select(F.explode("followers.to_cik"))).distinct()
    ranks = cut_lineage(companies.select("cik", F.lit(1.0).alias("rank"), F.lit(1.0).alias("passed")))
    while True:
        for _ in range(STEPS_PER_ROUND):
            part = lambda cik, rank, passed: F.struct(cik.alias("cik"), rank.alias("rank"), passed.alias("passed"))
            moved = F.transform("followers", lambda f: part(f["to_cik"], F.col("passed") * f["share"], F.col("passed") * f["share"]))
            kept = F.array(part(F.col("cik"), F.col("rank"), F.lit(0.0)))
            parts = ranks.join(followers, "cik", "left").select(F.inline(F.concat(kept, F.coalesce(moved, F.array()))))
            ranks = parts.groupBy("cik").agg(F.sum("rank").alias("rank"), F.sum("passed").alias("passed"))
        ranks = cut_lineage(ranks)
        total, rest = ranks.agg(F.sum("rank"), F.sum("passed")).first()
        if not total or rest * damping / (1 - damping) <= precision * total:
            return ranks.select("cik", (F.col("rank") / F.lit(total)).alias("rank"))


def company_click_paths(requests: DataFrame, pause: dt.timedelta = PAUSE) -> DataFrame:
    """How often clients went from one company to another: from_cik, to_cik, n_steps, n_clients.

    A step is two neighbours among a client's requests, by time and then company id,
    with different ids and at most ``pause`` between them.  Needs column crawler;
    crawlers' requests and rows without client, time or company are left out.

    Neighbours are sought within hours, and the last request of an hour looks at the
    client's next active hour, so no task sorts all requests of a busy client.
    """
    people = requests.where("client IS NOT NULL AND ts IS NOT NULL AND cik IS NOT NULL AND NOT coalesce(crawler, false)")
    clicks = people.select("client", "ts", "cik").distinct().withColumn("hour", F.date_trunc("hour", "ts"))
    click = F.struct("ts", "cik")
    hours = clicks.groupBy("client", "hour").agg(F.min(click).alias("first"))
    later = hours.select("client", "hour", F.lead("first").over(Window.partitionBy("client").orderBy("hour")).alias("later"))
    inside = F.lead(click).over(Window.partitionBy("client", "hour").orderBy("ts", "cik"))
    steps = (
        clicks.withColumn("inside", inside)
        .join(later, ["client", "hour"])
        .withColumn("to", F.coalesce("inside", "later"))
        .where((F.col("to.cik") != F.col("cik")) & (F.col("to.ts") <= F.col("ts") + F.lit(pause)))
    )
    per_client = steps.groupBy(F.col("cik").alias("from_cik"), F.col("to.cik").alias("to_cik"), "client").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("from_cik", "to_cik").agg(F.sum("n").alias("n_steps"), F.count(F.lit(1)).alias("n_clients"))


def filing_readership(requests: DataFrame) -> DataFrame:
    """Successful requests of people per filing: cik, accession, n_reads, n_clients (distinct, 0 if none is known).

    Needs columns accession, code and crawler.
    """
    reads = requests.where("accession IS NOT NULL AND code BETWEEN 200 AND 299 AND NOT coalesce(crawler, false)")
    per_client = reads.groupBy("cik", "accession", "client").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("cik", "accession").agg(F.sum("n").alias("n_reads"), F.count("client").alias("n_clients"))
