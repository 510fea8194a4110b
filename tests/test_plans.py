"""Plan-level reuse of prepared lookups."""

from __future__ import annotations

from loglens.plans import common


def test_prepared_lookups_are_reused_and_bounded(spark, data_dir):
    roots = [str(data_dir / name) for name in ("sf0.001", "odd", "sf0.01")]
    first = common.prepared_region_index(spark, roots[0])
    assert common.prepared_region_index(spark, roots[0]) is first
    for root in roots[1:]:
        common.prepared_region_index(spark, root)
        common.prepared_floor_index(spark, root)
    assert len(common._PREPARED) <= common.MAX_PREPARED
    assert not any(frame.is_cached for frame in first.cached)
    assert common.prepared_region_index(spark, roots[0]) is not first
