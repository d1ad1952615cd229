"""Approximate nearest neighbours by an inverted multi-index.

Vectors are halved and each half is quantised by its own codebook, so a pair of
centroids names a cell. A query visits cells in the order of the summed distances of
their centroids, drawn from a heap, until they hold enough vectors; these are compared
with it exactly. Codebooks are fitted on a bounded sample, but every vector is indexed.

Defined results: vectors that are null, zero, of another length than most, or hold
null or non-finite components take no part; equal distances go to the smaller id; an
empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors compared by one task at a time.
CHUNK = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector is neither null, empty nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def codebook(sample: np.ndarray, size: int, steps: int = 12) -> np.ndarray:
    """``size`` centroids (fewer for fewer rows) by Lloyd's algorithm from random rows."""
    distinct = np.unique(sample, axis=0)
    centroids = distinct[np.random.default_rng(5).permutation(len(distinct))[:size]]
    for _ in range(steps):
        nearest = _squares(sample, centroids).argmin(axis=1)
        for k in np.unique(nearest):
            centroids[k] = sample[nearest == k].mean(axis=0)
    return centroids


def _squares(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(1)


def visited_cells(left: np.ndarray, right: np.ndarray, filled: np.ndarray, enough: int) -> list[int]:
    """Cells (left centroid * len(right) + right one) by summed distance until they hold ``enough`` vectors."""
    by_left, by_right = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, held, cells = [(left[by_left[0]] + right[by_right[0]], 0, 0)], 0, []
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(by_left[i]) * len(right) + int(by_right[j])
        if filled[cell]:
            cells.append(cell)
            held += filled[cell]
        if i + 1 < len(left) and j == 0:  # each cell has one predecessor, so none comes twice
            heapq.heappush(heap, (left[by_left[i + 1]] + right[by_right[0]], i + 1, 0))
        if j + 1 < len(right):
            heapq.heappush(heap, (left[by_left[i]] + right[by_right[j + 1]], i, j + 1))
    return cells


def search(
    vectors: DataFrame,
    queries: Column,
    vector: str = "embedding",
    key: str = "vec_id",
    nearest: int = 10,
    centroids: int = 32,
    share: float = 0.6,
    most_sample: int = 8_000,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``nearest`` others of each row that ``queries`` selects.

    ``share`` of all vectors is compared with each query; ``most_sample`` rows fit the codebooks.
    """
    spark = vectors.sparkSession
    rows = vectors.withColumn("is_query", F.coalesce(queries, F.lit(False)))
    rows = rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), "is_query")
    rows = rows.where(usable(F.col("v")) & F.col("id").isNotNull())
    lengths = rows.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, total = (lengths[0]["length"], lengths[0]["count"]) if lengths else (2, 0)
    rows = rows.where(F.size("v") == length)
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(total)) < most_sample) if total else rows
    sample = np.array([r["v"] for r in drawn.select("v").collect()] or np.zeros((1, length)))
    half = length // 2
    books = codebook(sample[:, :half], centroids), codebook(sample[:, half:], centroids)
    n_cells = len(books[0]) * len(books[1])

    @F.pandas_udf("int")
    def cell(found: pd.Series) -> pd.Series:
        matrix = np.stack(found.to_numpy())
        left, right = _squares(matrix[:, :half], books[0]), _squares(matrix[:, half:], books[1])
        return pd.Series(left.argmin(1) * len(books[1]) + right.argmin(1))

    indexed = rows.withColumn("cell", cell("v"))
    filled = np.zeros(n_cells, np.int64)
    for row in indexed.groupBy("cell").count().collect():  # at most one row for each pair of centroids
        filled[row["cell"]] = row["count"]
    parts = np.maximum(1, -(-filled // CHUNK))

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, found in zip(batch["id"], batch["v"], strict=True):
                left, right = _squares(found[None, :half], books[0])[0], _squares(found[None, half:], books[1])[0]
                cells = visited_cells(left, right, filled, max(nearest + 1, int(share * filled.sum())))
                spots = [(c, p) for c in cells for p in range(parts[c])]
                yield pd.DataFrame({"cell": [c for c, _ in spots], "part": [p for _, p in spots]}).assign(
                    id=name, v=[found] * len(spots)
                )[["cell", "part", "id", "v"]]

    def compare(there: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(there) and len(asked):
            names, matrix = there["id"].to_numpy(), np.stack(there["v"].to_numpy())
            for name, found in zip(asked["id"], asked["v"], strict=True):
                scores = np.sqrt(((matrix - found) ** 2).sum(axis=1))
                scores[names == name] = np.inf
                bound = np.partition(scores, nearest - 1)[nearest - 1] if len(scores) > nearest else np.inf
                near = np.flatnonzero((scores <= bound) & (scores < np.inf))
                near = near[np.lexsort((names[near], scores[near]))][:nearest]
                out += [(name, names[i], scores[i]) for i in near]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    # A crowded cell is dealt to several tasks, each of which meets the cell's queries.
    sizes = F.broadcast(spark.createDataFrame([(i, int(p)) for i, p in enumerate(parts)], "cell int, parts int"))
    spread = indexed.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    asked = rows.where("is_query").select("id", "v").mapInPandas(visits, "cell int, part int, id long, v array<double>")
    found = (
        spread.select("cell", "part", "id", "v")
        .groupBy("cell", "part")
        .cogroup(asked.groupBy("cell", "part"))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
