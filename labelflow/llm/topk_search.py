"""Exact top-k search by inner product over sparse integer vectors.

Every query meets every vector.  Queries and vectors are dealt into blocks, and
one task scores one block of each: term by term, the postings of a term (the
vectors that have it, with their weights) are added to the dense score array of
each query that has it too.  A partition step keeps the best scores of a block
and one small merge per query joins the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8_192
VECTOR_BLOCK = 32_768


def sparse_terms(values: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component that is not 0, as term and weight.

    Null if the vector is null or has a null, infinite or NaN component.
    """
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    terms = F.transform(values, lambda x, i: F.struct(i.cast("int").alias("term"), F.floor(F.lit(scale) * x.cast("double")).alias("weight")))
    return F.when(whole, F.filter(terms, lambda t: t["weight"] != 0))


def _postings(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids ascending; terms ascending and where the postings of each begin; row and weight of each posting.

    A term that a vector lists twice has the sum of both weights.
    """
    row = np.repeat(np.arange(len(ids)), vectors.value_lengths().to_numpy())
    term, weight = (x.to_numpy() for x in vectors.flatten().flatten())
    ids = ids.to_numpy()
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    row, ids = place[row], ids[order]
    order = np.lexsort((row, term))
    row, term, weight = row[order], term[order], weight[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (term[1:] != term[:-1])
    new = np.flatnonzero(new)
    row, term, weight = row[new], term[new], np.add.reduceat(weight, new) if len(new) else weight
    terms, begin = np.unique(term, return_index=True)
    return ids, terms, np.append(begin, len(term)), row, weight


def _score(k: int):
    def score(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if queries.num_rows and vectors.num_rows:
            vector_id, terms, begin, row, weight = _postings(vectors["id"].combine_chunks(), vectors["vector"].combine_chunks())
            wanted = queries["vector"].combine_chunks()
            for query_id, terms_of_query in zip(queries["id"].to_pylist(), wanted, strict=True):
                scores = np.zeros(len(vector_id), np.int64)
                asked, factor = (x.to_numpy() for x in terms_of_query.values.flatten())
                known = np.isin(asked, terms)
                for t, f in zip(np.searchsorted(terms, asked[known]).tolist(), factor[known].tolist(), strict=True):
                    scores[row[begin[t] : begin[t + 1]]] += f * weight[begin[t] : begin[t + 1]]
                own = vector_id != query_id
                scores, others = scores[own], vector_id[own]
                if len(scores) > k:
                    # All at or above the k-th score; ids ascend, so a stable sort leaves ties to the smaller.
                    best = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
                    scores, others = scores[best], others[best]
                best = np.argsort(-scores, kind="stable")[:k]
                found.append((np.full(len(best), query_id), others[best], scores[best]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return score


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5, query_block: int = QUERY_BLOCK, vector_block: int = VECTOR_BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors with the highest inner product for each query.

    Both tables have a long ``id`` and ``vector``, an array of term and weight
    (``sparse_terms``).  A query does not find vectors of its own id.  Ties go
    to the smaller id.  Rows without id or vector take no part; rows that repeat
    an id are vectors of their own, and queries that repeat an id count once.
    """
    queries = queries.where("id is not null and vector is not null").dropDuplicates(["id"])
    vectors = vectors.where("id is not null and vector is not null")
    n_queries, n_vectors = queries.count() // query_block + 1, vectors.count() // vector_block + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = queries.select("id", "vector", block(n_queries).alias("q"), every(n_vectors).alias("v"))
    vectors = vectors.select("id", "vector", block(n_vectors).alias("v"), every(n_queries).alias("q"))
    best = queries.groupBy("q", "v").cogroup(vectors.groupBy("q", "v")).applyInArrow(_score(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
