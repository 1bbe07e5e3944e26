"""Exact top-k search by inner product over an impact-ordered index.

Vectors are turned into integers and packed into index blocks. In a block every non-zero
component is a posting (row, dimension, value), and postings are stored in segments by
the power of two of their impact, largest first. A search adds up scores one segment
after the other. What the segments still to come can add to a row's score is bounded by
the query's length times that of the row's remaining components; once few rows can still
reach the top, the rest is provably out and the possible members are rescored exactly.
If no such proof comes earlier, all segments are read, which is exact as well.

The query set is packed into blocks too, and each of its blocks meets every index block.

Defined cases: vectors that are null or hold null or non-finite components take no part,
nor do rows without an id; a shorter vector counts as padded with zeros; of rows that
repeat a query's id the smallest vector is the query, and none of them is its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
K = 10
INDEX_ROWS = 4096  # vectors in an index block
QUERY_ROWS = 1024  # queries in a query block
FEW = 4  # possible members per result wanted at which exact rescoring beats further segments

PACKED = "ids binary, vectors binary, width int"


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``(vec_id, vector)`` with components floor(scale * x) of all rows that take part."""
    usable = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    )
    return vectors.where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    )


def _pack(rows: int):
    """Packs up to ``rows`` vectors into one row of two byte strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []

        def block() -> pa.RecordBatch:
            width = max(map(len, vectors))
            packed = np.zeros((len(vectors), width), np.int64)
            for row, vector in zip(packed, vectors, strict=True):
                row[: len(vector)] = vector
            data = [[np.array(ids, np.int64).tobytes()], [packed.tobytes()], [width]]
            return pa.record_batch([pa.array(d, t) for d, t in zip(data, (pa.binary(), pa.binary(), pa.int32()), strict=True)], ["ids", "vectors", "width"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(vec_id)
                vectors.append(vector.values.to_numpy(zero_copy_only=False))
                if len(ids) == rows:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return run


def impact_segments(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Postings by falling power of two of their impact: (rows, dimensions, values)."""
    rows, dimensions = np.nonzero(vectors)
    values = vectors[rows, dimensions]
    level = np.frexp(np.abs(values).astype(float))[1]
    return [(rows[at], dimensions[at], values[at]) for at in (level == x for x in np.unique(level)[::-1])]


def top_of_block(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query numbers, row numbers) that hold every member of each query's top ``k``."""
    wanted = min(k, len(vectors))
    q = queries.astype(float)
    length = np.sqrt((q**2).sum(1))
    rest = (vectors.astype(float) ** 2).sum(1)
    scores = np.zeros((len(q), len(vectors)))
    possible = np.ones(scores.shape, bool)
    for rows, dimensions, values in impact_segments(vectors):
        segment = np.zeros(vectors.shape)
        segment[rows, dimensions] = values
        scores += q @ segment.T
        rest = np.maximum(rest - (segment**2).sum(1), 0)
        slack = length[:, None] * np.sqrt(rest) * (1 + 1e-9) + 1e-9 * np.abs(scores)
        sure = np.partition(scores - slack, -wanted, axis=1)[:, -wanted]
        possible = scores + slack >= sure[:, None]
        if possible.sum() <= FEW * wanted * len(q):
            break
    return np.nonzero(possible)


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                width = max(r["width"], r["q_width"])
                ids, query_ids = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["q_ids"], np.int64)
                pad = lambda data, n, w: np.pad(np.frombuffer(data, np.int64).reshape(n, w), ((0, 0), (0, width - w)))
                vectors, queries = pad(r["vectors"], len(ids), r["width"]), pad(r["q_vectors"], len(query_ids), r["q_width"])
                # Rows with the query's own id may take places: look for that many more.
                own = int(np.isin(ids, query_ids).sum() and np.unique(ids, return_counts=True)[1].max())
                q, v = top_of_block(queries, vectors, k + own)
                other = query_ids[q] != ids[v]
                q, v = q[other], v[other]
                score = np.einsum("ij,ij->i", queries[q], vectors[v])
                order = np.lexsort((ids[v], -score, q))
                q, v, score = q[order], v[order], score[order]
                place = np.arange(len(q)) - np.searchsorted(q, q)
                best = place < k
                yield pa.record_batch(
                    [pa.array(query_ids[q[best]]), pa.array(ids[v[best]]), pa.array(score[best])], ["query_id", "vec_id", "score"]
                )

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = K, index_rows: int = INDEX_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with the other rows of ``vectors``:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; of equal scores the smaller id first.

    Both frames have ``vec_id`` and ``embedding``.
    """
    index = quantised(vectors).mapInArrow(_pack(index_rows), PACKED)
    asked = quantised(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = asked.mapInArrow(_pack(QUERY_ROWS), PACKED).toDF("q_ids", "q_vectors", "q_width")
    found = index.crossJoin(asked).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
