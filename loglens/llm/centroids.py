"""k-means clustering of integer vectors, with an exact search for the nearest centroid that skips most distances.

Equal-average equal-variance search (Lee and Chen, "A fast search algorithm for vector quantization using mean
pyramids of codewords", 1995, and its predecessors): for vectors x and c of d components with means m and deviations v
(the length of the vector less its mean), |x - c|^2 >= d (m_x - m_c)^2 + (v_x - v_c)^2.  Centroids are sorted by mean
and looked at outward from the vector's own mean.  The first term alone ends a search; both rule a centroid out; only
what is left is measured, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.session import stored

#: Components are whole numbers below this size, so that a squared distance of 64 of them fits 63 bits.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, column: str, size: int = 64, scale: int = 1024) -> DataFrame:
    """Columns vec_id and components (array<int>): floor(``scale`` * x) of each component x, taken as a double.

    Left out are null vectors, those that have not exactly ``size`` components or a null or
    non-finite one, and those with a result of 2**27 or more in size, whose distances would not fit a long.
    """
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))  # NaN is above all numbers
    return vectors.where((F.size(column) == size) & fits).select("vec_id", whole.cast("array<int>").alias("components"))


def starting_vectors(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The ``count`` vectors that come first by the SHA-256 of ``seed:vec_id``; fewer if there are no more.

    A null id counts as empty text; rows that share an id are ordered by their components.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(key.alias("key"), "components").orderBy("key", "components").limit(count).collect()
    return np.array([r["components"] for r in first], np.int64)


@dataclass
class Centroids:
    """Centroids with what the search needs; numbers are positions in ``vectors``."""

    vectors: np.ndarray

    def __post_init__(self) -> None:
        means = self.vectors.mean(axis=1)
        self.order = np.argsort(means, kind="stable")
        self.sorted, self.means = self.vectors[self.order], means[self.order]
        self.deviations = np.linalg.norm(self.sorted - self.means[:, None], axis=1)

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each row (of equally near ones the smallest) and its squared distance."""
        size = rows.shape[1]
        means = rows.mean(axis=1)
        deviations = np.linalg.norm(rows - means[:, None], axis=1)
        best = np.full(len(rows), np.iinfo(np.int64).max)
        number = np.full(len(rows), len(self.order))
        # What rounding can add to a bound, many times over: a centroid is ruled out only for certain.
        largest = np.max(size * self.means**2 + self.deviations**2)
        slack = 1e-12 * (size * means**2 + deviations**2 + largest)
        padded = np.r_[-np.inf, self.means, np.inf]
        above = np.searchsorted(self.means, means)
        below = above - 1
        left = np.arange(len(rows))
        while len(left):
            down, up = means[left] - padded[below[left] + 1], padded[above[left] + 1] - means[left]
            bound = size * np.minimum(down, up) ** 2
            further = bound - slack[left] <= best[left]  # never at both ends, where the bound is infinite
            further &= np.isfinite(bound)
            left, bound, lower = left[further], bound[further], (down <= up)[further]
            at = np.where(lower, below[left], above[left])
            below[left] -= lower
            above[left] += ~lower
            close = bound + (deviations[left] - self.deviations[at]) ** 2 - slack[left] <= best[left]
            row, at = left[close], at[close]
            apart = rows[row] - self.sorted[at]
            distance, named = np.einsum("ij,ij->i", apart, apart), self.order[at]
            better = (distance < best[row]) | ((distance == best[row]) & (named < number[row]))
            best[row[better]], number[row[better]] = distance[better], named[better]
        return number, best


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return batch["components"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)


def _sums(centroids: Centroids) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count and componentwise sum of the vectors nearest to each centroid, one row for each centroid and task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids.vectors), np.int64), np.zeros_like(centroids.vectors)
        for batch in batches:
            if not len(batch):
                continue
            rows = _rows(batch)
            number, _ = centroids.nearest(rows)
            order = np.argsort(number, kind="stable")
            present, first, n = np.unique(number[order], return_index=True, return_counts=True)
            counts[present] += n
            sums[present] += np.add.reduceat(rows[order], first)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met, pa.int32()), pa.array(counts[met]), pa.array(list(sums[met]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    return add


def moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Centroids at the floor of the mean of their vectors; one without vectors stays where it is."""
    parts = vectors.select("components").mapInArrow(_sums(centroids), "cluster int, n long, sums array<long>")
    # Tasks add up in longs; their sums may need more digits.
    places = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    totals = places.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    after = centroids.vectors.copy()
    for r in totals.collect():  # one row for each component of each centroid
        after[r["cluster"], r["place"]] = int(r["total"]) // r["n"]
    return Centroids(after)


def cluster_vectors(vectors: DataFrame, start: np.ndarray, rounds: int = 10) -> DataFrame:
    """Cluster the rows of ``integer_vectors`` around centroids that start at ``start``.

    Each of ``rounds`` rounds assigns every vector to its nearest centroid and moves the
    centroids; vectors are then assigned once more.  Columns: vec_id, cluster (number of the
    centroid), distance (squared), cluster_inertia and inertia (distances summed over the
    cluster and over all), centroid_sha256 (of its components as decimal numbers with commas
    between them).  Every row comes back, repeated ones and those without an id too.  ``vectors`` is read once for each
    round: pass a stored table.  Without vectors there are no rows.
    """
    spark = vectors.sparkSession
    if not len(start):
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = Centroids(start)
    for _ in range(rounds):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                number, distance = centroids.nearest(_rows(batch))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(number, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stored(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "components").mapInArrow(assign, "vec_id long, cluster int, distance long"),
        "vector-clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.vectors.tolist()]
    about = spark.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
