"""Clients present at once, sequences of companies and company ranks, against plain versions; rows are made up."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from loglens.operators import visits
from loglens.operators.networks import heavy_networks


def requests(spark, rows):
    return spark.createDataFrame(rows, "client string, at long, cik string, crawler boolean").selectExpr(
        "client", "timestamp_seconds(1498262400 + at) AS ts", "cik", "crawler")


def random_requests(seed, n=400):
    rng = random.Random(seed)
    rows = [(rng.choice("abcdefgh"), rng.randrange(24) * 7200 + rng.randrange(900), rng.choice("1234567"), rng.choice([None, False, False, True])) for _ in range(n)]
    return rows + rows[:20] + [(None, 5, "1", None), ("a", None, "1", None), ("a", 7, None, None)]


def plain_visits(rows, pause=1800):
    """The requests of each visit, in time order."""
    found = defaultdict(list)
    last, number = {}, Counter()
    for client, at, cik in sorted({r for r in rows if None not in r}):
        number[client] += at - last.get(client, at) > pause
        last[client] = at
        found[client, number[client]].append((at, cik))
    return list(found.values())


def test_visit_sequences(spark):
    rows = random_requests(1)
    every = [[c for c in dict.fromkeys(cik for _, cik in visit)] for visit in plain_visits([r[:3] for r in rows if not r[3]])]
    enough = max(2, math.ceil(Decimal("0.03") * len(every)))
    supports = Counter(s for v in every for k in range(2, len(v) + 1) for s in combinations(v, k))
    got = visits.visit_sequences(requests(spark, rows), Decimal("0.03")).collect()
    assert {tuple(r.companies): r.n_visits for r in got} == {s: n for s, n in supports.items() if n >= enough} and len(got) > 5
    assert visits.visit_sequences(requests(spark, rows[:1])).collect() == []


def test_peak_clients(spark):
    rows = random_requests(2)
    present = Counter(
        second for visit in plain_visits([(r[0], r[1], "") for r in rows]) for second in range(visit[0][0], visit[-1][0] + 1))
    want = {}
    for second, n in sorted(present.items()):
        if n > want.get(second // 86400, (0, 0))[0]:
            want[second // 86400] = (n, second)
    got = visits.peak_clients_per_day(requests(spark, rows)).selectExpr("peak_clients", "unix_seconds(peak_at) - 1498262400 AS at").collect()
    assert {r["at"] // 86400: (r.peak_clients, r["at"]) for r in got} == want


def test_company_rank_solves_its_equations(spark):
    rng = random.Random(4)
    steps = {(a, b): rng.randint(1, 9) for a in range(30) for b in rng.sample(range(40), 3) if a != b}
    table = spark.createDataFrame([(str(a), str(b), n) for (a, b), n in steps.items()], "from_cik string, to_cik string, n_steps long")
    rank = {int(r.cik): r["rank"] for r in visits.company_rank(table).collect()}
    assert abs(sum(rank.values()) - 1) < 1e-9
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    lost = sum(r for c, r in rank.items() if not leaving[c])
    for c, r in rank.items():
        arriving = sum(rank[a] * n / leaving[a] for (a, b), n in steps.items() if b == c)
        assert abs(r - (0.15 / len(rank) + 0.85 * (arriving + lost / len(rank)))) < 1e-9
    assert visits.company_rank(table.limit(0)).collect() == []


def test_heavy_networks_leave_out_heavy_parts(spark):
    counts = {(10 << 24) + (1 << 16) + (1 << 8): 50, (10 << 24) + (1 << 16) + (2 << 8): 6, (10 << 24) + (1 << 16) + (3 << 8): 6, (10 << 24) + (9 << 16): 8, 200 << 24: 30}
    rows = spark.createDataFrame([(n,) for n, times in counts.items() for _ in range(times)] + [(None,)] * 9, "ip_num long")
    got = {(r.prefix, r.network): (r.req_count, r.own_count) for r in heavy_networks(rows, Decimal("0.12")).collect()}
    assert got == {(24, "10.1.1.0"): (50, 50), (24, "200.0.0.0"): (30, 30), (16, "10.1.0.0"): (62, 12)}
    assert heavy_networks(rows.where("ip_num IS NULL")).collect() == []
