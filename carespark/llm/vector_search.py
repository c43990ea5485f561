"""Exact search for the vectors of largest inner product, pruned by segment statistics.

A vector is cut into segments, each known by its mean and deviation.  For two
vectors, the products of means plus those of deviations bound the inner
product from above (Cauchy-Schwarz).  Every block of queries meets every block
of vectors once: bounds from few wide segments discard most pairs, those from
many narrow ones discard more, and only the survivors' products are computed.
All values are whole numbers, so products are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm.scratch import Scratch

BLOCK = 2048  # vectors in a block
SEGMENTS = (4, 16)
SCALE = 256


def scaled_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, size, vector): components times ``scale``, rounded down.

    Vectors that are null, empty or have a null or non-finite component, and
    rows without ``vec_id``, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id",
        F.size("embedding").alias("size"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def _blocks(vectors: DataFrame) -> DataFrame:
    """(size, ids, data): up to ``BLOCK`` vectors of equal length in one row, as bytes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                for at in range(0, len(rows), BLOCK):
                    part = rows.slice(at, BLOCK)
                    ids = part["vec_id"].to_numpy().astype(np.int64)
                    data = part["vector"].flatten().to_numpy().reshape(len(part), size)
                    order = np.argsort(ids, kind="stable")
                    columns = [[int(size)], [ids[order].tobytes()], [data[order].tobytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                        ["size", "ids", "data"],
                    )

    return vectors.mapInArrow(collect, "size int, ids binary, data binary")


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose products with each other bound the vectors' inner products from above."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    widths = np.sqrt([part.shape[1] for part in parts])
    means = np.stack([part.mean(axis=1) for part in parts], axis=1)
    deviations = np.stack([part.std(axis=1) for part in parts], axis=1)
    return np.concatenate((means * widths, deviations * widths), axis=1)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """(query row, vector row, product) of each query's ``k`` best vectors; equal products by smaller id."""
    found = []
    stats = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in SEGMENTS]
    bounds = stats[0][0] @ stats[0][1].T
    for row, bound in enumerate(bounds):
        bound[ids == query_ids[row]] = -np.inf
        likely = np.argpartition(-bound, min(k, len(bound) - 1))[: k + 1]
        likely = likely[np.isfinite(bound[likely])]
        products = vectors[likely] @ queries[row]
        least = np.sort(products)[-k] if len(products) >= k else -np.inf
        slack = 1e-6 * (1 + abs(least)) if np.isfinite(least) else 0
        left = np.flatnonzero((bound >= least - slack) & np.isfinite(bound))
        for of_queries, of_vectors in stats[1:]:
            left = left[of_vectors[left] @ of_queries[row] >= least - slack]
        products = vectors[left] @ queries[row]
        best = np.lexsort((ids[left], -products))[:k]
        found += zip([row] * len(best), left[best], products[best])
    return found


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` other vectors of largest inner product.

    ``vectors`` comes from :func:`scaled_vectors`; ``is_query`` selects the
    queries among them.  Ranks start at 1 and equal scores go by smaller
    vec_id.  Only vectors of the query's length are compared, and rows with
    the query's own id aren't.  A query without others has no rows; repeated
    rows of one id count as one vector if they are equal.
    """
    scratch = Scratch(vectors.sparkSession)
    distinct = vectors.dropDuplicates()
    blocks = scratch.store(_blocks(distinct).withColumn("block", F.monotonically_increasing_id()), "vectors")
    queries = _blocks(distinct.where(is_query)).withColumn("query_block", F.monotonically_increasing_id())
    queries = scratch.store(queries.withColumnsRenamed({"ids": "query_ids", "data": "query_data"}), "queries")
    # Every block of queries goes to every block of vectors of its length.
    meetings = blocks.select("size", "block").join(queries.select("size", "query_block"), "size").drop("size")
    pairs = meetings.join(queries, "query_block").join(blocks.drop("size"), "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                query_ids, ids = (np.frombuffer(pair[c], np.int64) for c in ("query_ids", "ids"))
                query_data, data = (np.frombuffer(pair[c]).reshape(-1, pair["size"]) for c in ("query_data", "data"))
                found = best_in_block(query_ids, query_data, ids, data, k)
                rows, at, products = (np.array(x) for x in zip(*found)) if found else (np.empty(0, int),) * 3
                columns = [query_ids[rows], ids[at], products.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
