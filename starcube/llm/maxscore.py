"""Exact top-k search by inner product with MaxScore pruning.

The components of a query vector are its terms. In a shard of vectors, each term has a lowest and a
highest possible contribution. Terms are taken by the size of their range. The widest eighth picks k vectors to
score in full; the last terms aren't essential if all of them at their highest can't lift a vector that is at its
lowest in the others to the k-th best of these scores.
Essential terms are summed for all vectors of the shard; the others are probed only while a vector stays
competitive. The best of all shards are merged.

Vectors and queries meet in groups of one shard and one block of queries, both of bounded size, so any
number of queries can be asked.

* null vectors, and those with null or non-finite components, take no part
* a vector shorter than others counts as if zeros followed
* ties go to the smaller id; repeated ids are rows of their own, and only the query's own row is left out
* fewer than k candidates: all of them; empty table: no rows
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.llm.storage import staged, table

SCALE = 1024
SHARD_ROWS = 4096
QUERY_ROWS = 2048


def quantised(frame: DataFrame, vector: str, key: str) -> DataFrame:
    """``row``, ``id`` and ``terms``, the floor of each scaled component, of the vectors that take part."""
    value = frame[vector].cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return frame.where(value.isNotNull() & finite).select(
        F.monotonically_increasing_id().alias("row"), frame[key].alias("id"), F.transform(value, lambda x: F.floor(x * SCALE)).alias("terms")
    )


def _matrix(terms: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = terms.to_pylist()
    out = np.zeros((len(rows), width), np.int64)
    for own, row in zip(out, rows, strict=True):
        own[: len(row)] = row
    return out


def best(query: np.ndarray, vectors: np.ndarray, k: int, left_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all vectors that score at least as high as the k-th best."""
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    ends = np.stack([query * low, query * high])
    least, most = ends.min(axis=0), ends.max(axis=0)
    terms = np.argsort(least - most, kind="stable")  # widest range first
    rest = np.append(np.cumsum(most[terms][::-1])[::-1], 0)  # what the terms from each on can add at most
    alive = np.flatnonzero(~left_out)
    if len(alive) <= k:
        return alive, vectors[alive] @ query
    step = max(1, len(terms) // 8)
    score = vectors[alive][:, terms[:step]] @ query[terms[:step]]
    first = alive[np.argpartition(-score, k - 1)[:k]]
    bar = (vectors[first] @ query).min()  # k vectors reach it
    others = np.append(0, np.cumsum(least[terms]))  # what the terms before each add at least
    enough = np.flatnonzero(others + rest < bar)
    split = max(step, enough[0] if len(enough) else len(terms))
    score = score + vectors[alive][:, terms[step:split]] @ query[terms[step:split]]
    for start in range(split, len(terms) + step, step):
        competitive = score + rest[min(start, len(terms))] >= bar
        alive, score = alive[competitive], score[competitive]
        own = terms[start : start + step]
        if len(own):
            score = score + vectors[np.ix_(alive, own)] @ query[own]
    return alive, score


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_row": [], "query_id": [], "id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            width = max(len(x) for side in (vectors, queries) for x in side.column("terms"))
            matrix, rows = _matrix(vectors.column("terms"), width), vectors.column("row").to_numpy()
            ids = np.array([np.iinfo(np.int64).max if x is None else x for x in vectors.column("id").to_pylist()])
            for row, key, query in zip(queries.column("row").to_pylist(), queries.column("id").to_pylist(), _matrix(queries.column("terms"), width), strict=True):
                found, score = best(query, matrix, k, rows == row)
                order = np.lexsort((ids[found], -score))[:k]
                out["query_row"] += [row] * len(order)
                out["query_id"] += [key] * len(order)
                out["id"] += vectors.column("id").take(pa.array(found[order])).to_pylist()
                out["score"] += score[order].tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return run


def top_k(frame: DataFrame, is_query, k: int = 10, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of each query's k best vectors.

    ``is_query`` is a condition on ``id``, a long, that says which rows are queries.
    """
    rows = staged(quantised(frame, vector, key), "vectors")
    count = rows.count()
    shards, blocks = 1 + count // SHARD_ROWS, 1 + rows.where(is_query).count() // QUERY_ROWS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vectors = rows.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")).withColumn("block", every(blocks))
    queries = rows.where(is_query).withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).withColumn("shard", every(shards))
    found = (
        vectors.groupBy("shard", "block")
        .cogroup(queries.groupBy("shard", "block"))
        .applyInArrow(_search(k), "query_row long, query_id long, id long, score long")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    found = top_k(table(spark, source_dir, "embeddings"), F.col("id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
