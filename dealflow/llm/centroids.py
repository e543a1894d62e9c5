"""Clusters vectors around centroids in exact integer arithmetic.

Components are integers, so sums don't depend on their order and reruns agree. The
centroids are literals of the query: each vector is compared with all of them in
its own row, without a join. A round sends one row of column sums for each centroid
to the driver, whatever the number of vectors, and reads the vectors once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.sources.storage import ensure_checkpoint_dir

Centroid = tuple[int, ...]


def integer_vectors(table: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``key`` and ``v``, the vectors with each component x as floor(``scale`` * x). Vectors that are
    NULL, of another length than ``size`` or hold a NULL, NaN or infinite component are left out."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    # NaN is greater than infinity
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return table.where(usable).select(key, whole.alias("v"))


def first_centroids(vectors: DataFrame, key: str, count: int, seed: int) -> list[Centroid]:
    """The ``count`` vectors whose keys have the smallest SHA-256 of ``seed:key``, in its order; all
    vectors if there are fewer."""
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string")), 256)
    return [tuple(r["v"]) for r in vectors.orderBy(drawn, "v").limit(count).select("v").collect()]


def _inner(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, x: total + x)


def _literal(centroid: Centroid) -> Column:
    return F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")


def nearest(v: Column, centroids: list[Centroid]) -> Column:
    """``gap`` and ``cluster``: the least squared distance from ``v`` to a centroid, less the squared
    length of ``v``, and that centroid's number. The smaller number wins a tie."""
    return F.array_min(F.array(*[
        F.struct(
            (F.lit(sum(x * x for x in c)) - 2 * _inner(v, _literal(c))).cast("long").alias("gap"),
            F.lit(number).alias("cluster"),
        )
        for number, c in enumerate(centroids)
    ]))


def moved(vectors: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Each centroid at the mean of the vectors nearest to it, rounded down; one that is nearest to none stays."""
    sums = vectors.select("v", nearest(F.col("v"), centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(
        F.count("*"), *[F.expr(f"sum(get(v, {k}))") for k in range(len(centroids[0]))]
    )
    new = list(centroids)
    for cluster, count, *totals in sums.collect():
        new[cluster] = tuple(total // count for total in totals)
    return new


def cluster_vectors(vectors: DataFrame, key: str, centroids: list[Centroid], rounds: int) -> tuple[DataFrame, list[Centroid]]:
    """Moves the centroids ``rounds`` times, then gives each vector its nearest one.

    ``vectors`` has ``key`` and ``v``, arrays of ``long`` as long as the centroids. Returns ``key``,
    ``cluster`` and the squared ``distance`` of each row, and the final centroids. Repeated rows count
    as often as they occur, and equal vectors share a cluster. Components must stay below 2^27 in size
    for distances to fit in a ``long``. Without centroids no row is returned."""
    ensure_checkpoint_dir(vectors.sparkSession)
    for _ in range(rounds if centroids else 0):
        centroids = moved(vectors, centroids)
    if not centroids:
        return vectors.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    found = vectors.select(key, _inner(F.col("v"), F.col("v")).alias("length"), nearest(F.col("v"), centroids).alias("n"))
    return found.select(key, "n.cluster", (F.col("length") + F.col("n.gap")).alias("distance")).checkpoint(), centroids
