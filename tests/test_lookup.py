"""Range lookups equal brute force, keep row counts, and plan without nested loops or Python."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.functions import ip_to_number
from loglens.operators.lookup import floor_index, geolocate, lookup_region_id, region_index

RANGE_SCHEMA = "region_id bigint, lo bigint, hi bigint, country string, state string, city string"


def brute_region(ranges, ip):
    if ip is None:
        return None
    hits = [r for r in ranges if r[1] is not None and r[2] is not None and r[1] <= ip <= r[2]]
    if not hits:
        return None
    return sorted(hits, key=lambda r: (-r[1], r[0]))[0][0]


def brute_floor(ranges, ip):
    if ip is None:
        return None
    los = sorted(r[1] for r in ranges if r[1] is not None)
    below = [x for x in los if x <= ip]
    if not below:
        return None
    best = max(below)
    return sum(1 for x in los if x < best)


def test_floor_example(spark):
    ranges = spark.createDataFrame([(i, lo, lo + 5, "c", None, None) for i, lo in enumerate([10, 20, 30, 40, 50])], RANGE_SCHEMA)
    probes = spark.createDataFrame([(p,) for p in [5, 20, 25, 35, 50, 4294967295, None]], "ip_num bigint")
    got = {r.ip_num: r.position for r in lookup_region_id(probes, floor_index(ranges)).collect()}
    assert got == {5: None, 20: 1, 25: 1, 35: 2, 50: 4, 4294967295: 4, None: None}


def test_dense_prefix_is_keyed_finely(spark):
    # 200 one-address-apart ranges in one /16 prefix, plus a wide range around them.
    rows = [(i, 65536 + 3 * i, 65536 + 3 * i + 1, f"c{i}", None, None) for i in range(200)]
    rows.append((999, 0, 10_000_000, "wide", None, None))
    index = region_index(spark.createDataFrame(rows, RANGE_SCHEMA))
    assert index.where("_ix_level = 1").count() > 0
    probes = [65536 + 3 * i + d for i in range(0, 200, 7) for d in (0, 1, 2)] + [5, 9_000_000]
    got = {r.ip_num: r.region_id for r in geolocate(spark.createDataFrame([(p,) for p in probes], "ip_num bigint"), index).collect()}
    expected = {p: brute_region(rows, p) for p in probes}
    assert got == expected


def test_geolocate_edges(spark):
    # One range spanning several /16 buckets, an overlapping pair, a gap and an inverted range.
    ranges = spark.createDataFrame(
        [
            (1, 100, 200, "A", None, None),
            (2, 150, 300, "B", None, None),
            (3, 65500, 200000, "C", None, None),
            (4, 1000, 900, "bad", None, None),
            (5, 150, 160, "E", None, None),
        ],
        RANGE_SCHEMA,
    )
    probes = [100, 149, 150, 155, 161, 200, 250, 300, 301, 65536, 200000, 200001, None, 950]
    df = spark.createDataFrame([(p,) for p in probes], "ip_num bigint")
    out = geolocate(df, region_index(ranges)).collect()
    assert len(out) == len(probes)
    got = {r.ip_num: r.region_id for r in out}
    assert got == {100: 1, 149: 1, 150: 2, 155: 2, 161: 2, 200: 2, 250: 2, 300: 2, 301: None,
                   65536: 3, 200000: 3, 200001: None, None: None, 950: None}


ranges_strategy = st.lists(
    st.tuples(st.integers(0, 300_000), st.integers(0, 200_000)), min_size=1, max_size=12
)


@settings(max_examples=15, deadline=None)
@given(ranges_strategy, st.lists(st.integers(0, 600_000), min_size=1, max_size=25), st.sampled_from([1, 64]))
def test_lookups_equal_brute_force(spark, spans, probes, dense):
    ranges = [(i, lo, lo + width, f"c{i}", None, None) for i, (lo, width) in enumerate(spans)]
    rdf = spark.createDataFrame(ranges, RANGE_SCHEMA)
    pdf = spark.createDataFrame([(p,) for p in probes], "ip_num bigint")
    located = geolocate(pdf, region_index(rdf, dense_segments=dense)).collect()
    assert sorted((r.ip_num, -1 if r.region_id is None else r.region_id) for r in located) == sorted(
        (p, -1 if brute_region(ranges, p) is None else brute_region(ranges, p)) for p in probes
    )
    floors = lookup_region_id(pdf, floor_index(rdf, dense_segments=dense)).collect()
    assert sorted((r.ip_num, -1 if r.position is None else r.position) for r in floors) == sorted(
        (p, -1 if brute_floor(ranges, p) is None else brute_floor(ranges, p)) for p in probes
    )


def test_probe_plan_is_an_equi_join_without_python(spark):
    ranges = spark.createDataFrame([(1, 100, 200, "A", None, None)], RANGE_SCHEMA)
    df = spark.createDataFrame([(150,)], "ip_num bigint")
    plan = geolocate(df, region_index(ranges))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_before_an_inner_lookup_do_not_number_addresses(spark):
    ranges = spark.createDataFrame([(1, 0, 200, "A", None, None), (2, 2**32 - 9, 2**32 - 1, "B", None, None)], RANGE_SCHEMA)
    texts = ["0.0.0.150", "0.0.0.150", "0.0.0.0", "0.0.0.201", "255.255.255.255", "1.2.3", "nodot", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "ip string").withColumn("ip_num", ip_to_number("ip"))
    located = geolocate(df, region_index(ranges), how="inner")
    found = sorted((r.ip, r.ip_num, r.region_id) for r in located.collect())
    assert found == [("0.0.0.0", 0, 1), *[("0.0.0.150", 150, 1)] * 2, ("255.255.255.255", 2**32 - 1, 2)]
    plan = located._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "split(" in line]


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))
def test_dyadic_blocks_tile_the_range_exactly(spark, a, b):
    from loglens.operators.lookup import explode_dyadic_blocks

    lo, hi = min(a, b), max(a, b)
    df = spark.createDataFrame([(lo, hi)], "lo bigint, hi bigint")
    blocks = sorted(
        (r.block << r.level, ((r.block + 1) << r.level) - 1) for r in explode_dyadic_blocks(df, "lo", "hi").collect()
    )
    assert blocks[0][0] == lo and blocks[-1][1] == hi
    assert all(x[1] + 1 == y[0] for x, y in zip(blocks, blocks[1:]))
    assert len(blocks) <= 66


@settings(max_examples=15, deadline=None)
@given(ranges_strategy)
def test_overlap_pairs_equal_brute_force(spark, spans):
    from loglens.operators.quality import validate_ip_ranges

    ranges = [(i, lo, lo + width, "c", None, None) for i, (lo, width) in enumerate(spans)]
    expected = sorted(
        (a[0], b[0]) for a in ranges for b in ranges
        if (a[1], a[0]) < (b[1], b[0]) and a[2] >= b[1] and b[2] >= a[1]
    )
    got = sorted((r.region_id, r.other_region_id) for r in validate_ip_ranges(spark.createDataFrame(ranges, RANGE_SCHEMA)).collect())
    assert got == expected


def test_prepared_lookups_are_released(spark):
    from loglens.operators.lookup import prepare_index

    ranges = spark.createDataFrame([(1, 100, 200, "A", None, None)], RANGE_SCHEMA)
    prepared = prepare_index(region_index(ranges))
    assert all(frame.is_cached for frame in prepared.cached)
    prepared.release()
    assert not any(frame.is_cached for frame in prepared.cached)
    adhoc = geolocate(spark.createDataFrame([(150,)], "ip_num bigint"), region_index(ranges)).first()
    assert adhoc.region_id == 1
