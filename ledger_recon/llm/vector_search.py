"""Exact top-k search by inner product, over an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance to it, so the
vectors of a pivot lie in rings around it, and the index is a sorted list of
ring sections. Once a query has k results, the triangle inequality says how
far from each pivot a better one can lie; sections beyond are never read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.session import saved

PIVOTS = 32
SECTION_ROWS = 4096
_EXACT = float(1 << 53)


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id`` and ``vector``: each component times ``scale``, rounded down.

    Rows whose id or vector is null, or whose vector holds a null, NaN or
    infinite component, are left out.
    """
    v = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & sound).select(
        F.col(id_col).cast("long").alias("id"), v.alias("vector"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 64, pivots: int = PIVOTS, section_rows: int = SECTION_ROWS) -> DataFrame:
    """The ``k`` other vectors with the highest inner product for every query row.

    ``is_query`` is a condition on ``id``. Components are scaled and rounded
    down to integers first (see :func:`scaled`). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; equal scores are ranked by
    smaller id. Vectors of different lengths are compared as if the shorter
    one ended in zeros. Scores beyond the range of a long are cut off there.
    Repeated rows count as separate candidates, but none with the query's id.
    """
    rows = saved(scaled(vectors, id_col, vector_col, scale).withColumn("is_query", is_query), "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).select("vector").collect()
    centres = _matrix([r.vector for r in chosen], size)
    keyed = rows.mapInArrow(lambda b: _keyed(b, centres, size),
                            "id bigint, vector array<double>, is_query boolean, pivot int, distance double")
    index = saved(keyed.repartitionByRange("pivot", "distance", F.xxhash64("id"))
                  .sortWithinPartitions("pivot", "distance").mapInArrow(lambda b: _sections(b, size, section_rows), SECTION),
                  "sections").withColumn("section", F.xxhash64("pivot", "low", "high", "ids"))
    longest = index.agg(F.max("norm")).first()[0] or 0.0
    asked = saved(index.filter(F.size("query_rows") > 0).mapInArrow(
        lambda b: _first_answers(b, centres, size, k, longest),
        "section bigint, query_ids binary, queries binary, least binary, reach array<struct<pivot: int, low: double, high: double>>"),
        "queries")
    reach = asked.select(F.col("section").alias("query_section"), F.explode("reach").alias("r")).select(
        "query_section", F.col("r.pivot").alias("pivot"), F.col("r.low").alias("from"), F.col("r.high").alias("to"))
    rings = index.select("section", "pivot", "low", "high")
    pairs = reach.join(rings, "pivot").filter("low <= `to` and high >= `from`").select("query_section", "section")
    found = (pairs.join(asked.select(F.col("section").alias("query_section"), "query_ids", "queries", "least"), "query_section")
             .join(index.select("section", "ids", "matrix"), "section")
             .mapInArrow(lambda b: _answers(b, size, k), "query_id bigint, vec_id bigint, score bigint"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


SECTION = "pivot int, low double, high double, norm double, ids binary, matrix binary, query_rows array<int>"


def _matrix(vectors, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([np.linalg.norm(x - c, axis=1) for c in centres], axis=1)


def _keyed(batches, centres, size):
    for b in batches:
        x = _matrix(b["vector"].to_pylist(), size)
        d = _distances(x, centres)
        pivot = d.argmin(1) if len(x) else np.zeros(0, np.int64)
        yield pa.record_batch([*b.columns, pivot.astype(np.int32), d[np.arange(len(x)), pivot]],
                              [*b.schema.names, "pivot", "distance"])


def _sections(batches, size, most):
    for b in batches:
        pivot, distance, ids = (b[c].to_numpy() for c in ("pivot", "distance", "id"))
        asks = b["is_query"].to_numpy(zero_copy_only=False).astype(bool)
        x = _matrix(b["vector"].to_pylist(), size)
        edges = np.flatnonzero(np.r_[True, pivot[1:] != pivot[:-1]]) if len(ids) else []
        for a, z in zip(edges, [*edges[1:], len(ids)]):
            for i in range(a, z, most):
                j = min(i + most, z)
                yield pa.record_batch([
                    pa.array([pivot[i]], pa.int32()), pa.array([distance[i]]), pa.array([distance[j - 1]]),
                    pa.array([float(np.linalg.norm(x[i:j], axis=1).max())]), pa.array([ids[i:j].tobytes()], pa.binary()),
                    pa.array([x[i:j].tobytes()], pa.binary()), pa.array([np.flatnonzero(asks[i:j])], pa.list_(pa.int32()))],
                    ["pivot", "low", "high", "norm", "ids", "matrix", "query_rows"])


def _scores(queries: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point as long as every sum fits, else as Python integers."""
    if not len(queries) or not len(x) or np.linalg.norm(queries, axis=1).max() * np.linalg.norm(x, axis=1).max() < _EXACT / 2:
        return (queries @ x.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in m.tolist()], object) for m in (queries, x)]
    return np.clip(whole[0] @ whole[1].T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def _first_answers(batches, centres, size, k, longest):
    """Search each query's own section, and derive how far around each pivot it must look on."""
    for b in batches:
        for r in b.to_pylist():
            ids, x = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["matrix"]).reshape(-1, size)
            asked = np.array(r["query_rows"])
            q = x[asked]
            scores = _scores(q, x).astype(np.float64)
            scores[ids[asked][:, None] == ids[None, :]] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(q), -np.inf)
            # |q - v|^2 = |q|^2 + |v|^2 - 2qv, and v's distance to a pivot differs from q's by |q - v| at most.
            squares = (q * q).sum(1) + longest ** 2
            radius = np.sqrt(np.maximum(squares - 2 * least, 0)) + 1e-6 * np.sqrt(squares) + 1e-6
            d = _distances(q, centres)
            low, high = (d - radius[:, None]).min(0), (d + radius[:, None]).max(0)
            yield pa.record_batch([
                pa.array([r["section"]], pa.int64()), pa.array([ids[asked].tobytes()], pa.binary()),
                pa.array([q.tobytes()], pa.binary()), pa.array([least.tobytes()], pa.binary()),
                pa.array([[{"pivot": p, "low": a, "high": z} for p, (a, z) in enumerate(zip(low.tolist(), high.tolist()))]],
                         pa.list_(pa.struct([("pivot", pa.int32()), ("low", pa.float64()), ("high", pa.float64())])))],
                ["section", "query_ids", "queries", "least", "reach"])


def _answers(batches, size, k):
    """The best ``k`` of a section for each query of another, if they can still count."""
    for b in batches:
        for r in b.to_pylist():
            ids, x = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["matrix"]).reshape(-1, size)
            query_ids, q = np.frombuffer(r["query_ids"], np.int64), np.frombuffer(r["queries"]).reshape(-1, size)
            scores, least = _scores(q, x), np.frombuffer(r["least"])
            out = []
            for i, row in zip(query_ids, scores):
                at = np.flatnonzero((row >= least[query_ids == i][0]) & (ids != i))
                at = at[np.lexsort((ids[at], -row[at].astype(np.float64), ))[:k]] if len(at) > k else at
                out.append((np.full(len(at), i), ids[at], row[at]))
            yield pa.record_batch([np.concatenate(c) for c in zip(*out)], ["query_id", "vec_id", "score"])
