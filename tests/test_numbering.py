"""Rows numbered in sorted order over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from loglens.operators.numbering import numbered


def test_numbers_follow_the_order(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 50).alias("a"), F.col("id").alias("b")).repartition(7)
    # One value of a holds more than a third of all rows.
    rows = rows.withColumn("a", F.when(F.col("a") > 30, 5).otherwise(F.col("a")))
    found = numbered(rows, [F.col("a").desc(), F.col("b").asc()]).orderBy("number").collect()
    assert [r.number for r in found] == list(range(5000))
    assert [(r.a, r.b) for r in found] == sorted(((r.a, r.b) for r in found), key=lambda r: (-r[0], r[1]))
    assert numbered(rows.limit(0), [F.col("a")]).collect() == []
