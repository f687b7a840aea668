"""Approximate nearest neighbours by learned partitions.

On a sample, the graph of nearest neighbours is cut into parts of equal size with few edges
between them. A small classifier learns each vector's part. It then places every vector of
the table in a part, and sends each query to its most probable parts, where all vectors are
compared exactly. How much probability a query must cover is set on the sample, so that the
recall asked for is reached: queries in dense groups visit few parts, others more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the partition and the classifier are fitted on; larger tables are thinned by hash to about this many.
SAMPLE = 8_000
PARTS, NEIGHBOURS = 32, 10
#: Recall asked for on the sample, above the 0.9 that a search should reach.
RECALL = 0.96
#: Vectors and queries of a part are compared in blocks of about these many.
BLOCK_ROWS, BLOCK_QUERIES = 4096, 512


def nearest_in_sample(x: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of every row of unit vectors, nearest first."""
    found = []
    for at in range(0, len(x), 1000):
        near = x[at:at + 1000] @ x.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        top = np.argpartition(-near, k, axis=1)[:, :k]
        found.append(np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1), 1))
    return np.concatenate(found)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Cut the neighbour graph into equal parts: halve along main directions, then move nodes to where their neighbours are.

    A node moves only into a part with room: parts stay within a twentieth of their even size.
    """
    n = len(x)
    part = np.zeros(n, dtype=np.int64)
    groups = [np.arange(n)]
    while len(groups) < parts:
        groups.sort(key=len)
        own = groups.pop()
        centred = x[own] - x[own].mean(axis=0)
        order = own[np.argsort(centred @ np.linalg.svd(centred.T @ centred)[0][:, 0], kind="stable")]
        groups += [order[:len(own) // 2], order[len(own) // 2:]]
    for i, own in enumerate(groups):
        part[own] = i
    sources, targets = np.repeat(np.arange(n), graph.shape[1]), graph.ravel()
    room = int(np.ceil(1.05 * n / parts))
    for _ in range(10):
        ties = np.zeros((n, parts))
        np.add.at(ties, (sources, part[targets]), 1)
        np.add.at(ties, (targets, part[sources]), 1)
        gain = ties.max(axis=1) - ties[np.arange(n), part]
        sizes = np.bincount(part, minlength=parts)
        for node in np.argsort(-gain, kind="stable")[:int((gain > 0).sum())]:
            to = int(ties[node].argmax())
            if sizes[to] < room:
                sizes[part[node]] -= 1
                sizes[to] += 1
                part[node] = to
    return part


@dataclass
class Router:
    """A classifier of one hidden layer, and the probability that a query's parts must cover together."""

    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    cover: float = 1.0

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        scores = np.maximum(x @ self.w1 + self.b1, 0) @ self.w2 + self.b2
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def visits(self, x: np.ndarray, cover: float | None = None) -> np.ndarray:
        """Which parts each query visits: the most probable ones, until they cover enough."""
        p = self.probabilities(x)
        order = np.argsort(-p, axis=1, kind="stable")
        ahead = np.cumsum(np.take_along_axis(p, order, 1), axis=1) - np.take_along_axis(p, order, 1)
        visited = np.zeros(p.shape, dtype=bool)
        np.put_along_axis(visited, order, ahead < (self.cover if cover is None else cover), axis=1)
        return visited


def fit_router(x: np.ndarray, parts: int = PARTS, hidden: int = 128, rounds: int = 30) -> Router:
    """Partition the neighbour graph of a sample of unit vectors and train the classifier on it."""
    parts = max(1, min(parts, len(x) // 64))
    random = np.random.default_rng(3)
    dims = x.shape[1]
    if parts == 1:
        return Router(np.zeros((dims, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1))
    graph = nearest_in_sample(x, NEIGHBOURS)
    part = balanced_parts(x, graph, parts)
    # A vector's target is the spread of its neighbours and itself over the parts.
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), NEIGHBOURS), part[graph].ravel()), 1 / (NEIGHBOURS + 1))
    target[np.arange(len(x)), part] += 1 / (NEIGHBOURS + 1)
    weights = [random.normal(0, (2 / dims) ** 0.5, (dims, hidden)), np.zeros(hidden),
               random.normal(0, (1 / hidden) ** 0.5, (hidden, parts)), np.zeros(parts)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(rounds):
        order = random.permutation(len(x))
        for at in range(0, len(x), 256):
            own = order[at:at + 256]
            inner = np.maximum(x[own] @ weights[0] + weights[1], 0)
            scores = inner @ weights[2] + weights[3]
            e = np.exp(scores - scores.max(axis=1, keepdims=True))
            error = (e / e.sum(axis=1, keepdims=True) - target[own]) / len(own)
            back = (error @ weights[2].T) * (inner > 0)
            step += 1
            for i, g in enumerate([x[own].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)]):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                weights[i] -= 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    router = Router(*weights)
    # The least cover that finds enough of the true neighbours, as the index will hold them.
    home = router.probabilities(x).argmax(axis=1)
    tried = np.arange(0, len(x), max(1, len(x) // 2000))
    for cover in (*np.arange(0.3, 1.0, 0.05), 0.97, 0.99, 0.995, 0.999, 1.0):
        visited = router.visits(x[tried], cover)
        if np.take_along_axis(visited, home[graph[tried, :5]], axis=1).mean() >= RECALL:
            break
    router.cover = float(cover)
    return router


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array([*vectors], dtype=np.float64)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def find_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                    vector: str = "embedding", sample: int = SAMPLE) -> DataFrame:
    """The k nearest vectors by cosine for each query: query_id, rank from 1, the id column and score.

    Both tables hold the id and vector columns; a query is not its own neighbour. Ties go to
    the smaller id. Vectors that are null, zero, or hold null or non-finite components take
    no part, nor do rows without an id; vectors should have one length. Fewer than k are
    returned only if the parts visited hold fewer; tables too small to cut have one part.
    """
    spark = vectors.sparkSession
    v = F.col("vector")
    plain = F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists(v, lambda c: c != 0)
    usable = lambda df: df.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias(
        "vector")).where(F.col("id").isNotNull() & v.isNotNull() & F.coalesce(plain, F.lit(False)))
    rows, asked = usable(vectors), usable(queries)
    count = rows.count()
    thinned = rows if count <= sample else rows.where(
        F.shiftrightunsigned(F.xxhash64("id"), 32) < int(2**32 * sample / count))
    fitted_on = thinned.orderBy("id").toPandas()["vector"]
    empty = f"query_id long, rank int, {id_column} long, score double"
    if not len(fitted_on):
        return spark.createDataFrame([], empty)
    model = spark.sparkContext.broadcast(fit_router(_unit(_matrix(fitted_on))))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                batch["part"] = model.value.probabilities(_unit(_matrix(batch["vector"]))).argmax(axis=1)
                yield batch

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                query, part = np.nonzero(model.value.visits(_unit(_matrix(batch["vector"]))))
                yield batch.iloc[query].assign(part=part)

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        """Pack the rows of each part into blocks of about ``size``, so that no part is too large for a task."""
        sizes = df.groupBy("part").agg(F.ceil(F.count("*") / size).alias("blocks"))
        return df.join(sizes, "part").groupBy("part", F.pmod(F.xxhash64("id"), "blocks").alias("block")).agg(
            F.collect_list(F.struct("id", "vector")).alias(name)).drop("block")

    schema = "id long, vector array<double>, part long"
    index = blocks(rows.mapInPandas(placed, schema), BLOCK_ROWS, "held")
    visits = blocks(asked.mapInPandas(routed, schema), BLOCK_QUERIES, "asked")

    def unpacked(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array([r["id"] for r in block])
        order = np.argsort(ids, kind="stable")
        return ids[order], _matrix([r["vector"] for r in block])[order]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for held, wanted in zip(batch["held"], batch["asked"]):
                (ids, x), (query_ids, q) = unpacked(held), unpacked(wanted)
                lengths = np.sqrt((x * x).sum(axis=1))
                near = _unit(q) @ _unit(x).T
                near[query_ids[:, None] == ids[None, :]] = -np.inf
                top = min(k, len(ids))
                limit = np.partition(near, len(ids) - top, axis=1)[:, len(ids) - top]
                found = []
                for i, query in enumerate(query_ids):
                    # Equal vectors must score equally: those near the limit are measured again, row by row.
                    close = np.flatnonzero((near[i] >= limit[i] - 1e-9) & (near[i] > -np.inf))
                    exact = (x[close] * q[i]).sum(axis=1) / (lengths[close] * np.sqrt((q[i] * q[i]).sum()))
                    best = np.lexsort((ids[close], -exact))[:k]
                    found.append(pd.DataFrame({"query_id": query, "id": ids[close][best], "score": exact[best]}))
                yield pd.concat(found)

    near = index.join(visits, "part").select("held", "asked").mapInPandas(compared, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")
