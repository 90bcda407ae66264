"""Exact nearest neighbours of binary codes.

Each partition of the codes builds its own multi-index.  A first search in one
of them gives every query a distance within which it has k codes; the others
then only return what is as near, and the best k of all are the answer.
Queries go to the partitions in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightstats.llm.hamming import MultiIndex
from flightstats.sources.tables import load_table

QUERY_BLOCK = 50_000
FOUND = "query_id long, distance int, id long"


def sign_codes(vectors: str | Column) -> Column:
    """64-bit codes: bit n is set where element n of the vector is positive.

    Null elements and missing ones count as not positive; a null vector has no code.
    """
    @F.pandas_udf("long")
    def codes(values: pd.Series) -> pd.Series:
        bits = np.zeros((len(values), 64), np.uint8)
        for row, value in enumerate(values):
            if value is not None:
                if len(value) > 64:
                    raise ValueError("vectors may have at most 64 elements")
                bits[row, :len(value)] = np.asarray(value, float) > 0
        packed = np.packbits(bits, axis=1).view(">i8")[:, 0].astype(np.int64)
        return pd.Series(packed).astype("Int64").mask(values.isna())

    return codes(vectors)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, block: int = QUERY_BLOCK) -> DataFrame:
    """The k codes nearest to each query: ``query_id, rank, id, distance``.

    Both tables have ``id, code``.  Equal distances are ordered by id, so the
    answer is unique; a query that is itself among the codes finds itself.
    Rows without id or code are left out; repeated rows count once.
    """
    codes = codes.select("id", "code").where("id is not null and code is not null")
    queries = queries.select("id", "code").where("id is not null and code is not null").distinct()
    blocks = max(1, -(-queries.count() // block))

    def search(codes: DataFrame, wanted: pd.DataFrame) -> DataFrame:
        asked, query_ids = wanted["code"].to_numpy(np.int64).view(np.uint64), wanted["id"].to_numpy()
        reach = wanted["reach"].to_numpy(np.int64)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = [(b["code"].to_numpy(), b["id"].to_numpy()) for b in batches if b.num_rows]
            if not rows or not len(asked):
                return
            own, ids = (np.concatenate(part) for part in zip(*rows))
            order = np.lexsort((ids, own))
            own, ids = own[order], ids[order]
            new = np.append(True, (own[1:] != own[:-1]) | (ids[1:] != ids[:-1]))
            own, ids = own[new], ids[new]
            distinct, first, size = np.unique(own, return_index=True, return_counts=True)
            index = MultiIndex(distinct.view(np.uint64), max(4, round(64 / max(1, np.log2(len(distinct))))))
            for at in range(0, len(asked), 50):
                out = []
                for query, (found, far) in zip(query_ids[at:at + 50], index.nearest(asked[at:at + 50], k, reach[at:at + 50])):
                    # Of equal codes only the k smallest ids can be among the k nearest.
                    hits = [(d, i) for c, d in zip(found, far) for i in ids[first[c]:first[c] + min(k, size[c])]]
                    out += [(query, d, i) for d, i in sorted(hits)[:k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[n] for r in out], t) for n, t in enumerate((pa.int64(), pa.int32(), pa.int64()))],
                    ["query_id", "distance", "id"])

        return codes.mapInArrow(find, FOUND)

    # Of the partitions that hold codes, the first one sets how far the others have to look.
    first = codes.select(F.spark_partition_id().alias("part")).agg(F.min("part")).first()[0]
    found = None
    for n in range(blocks):  # each block of queries is collected and sent to all partitions
        wanted = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == n).toPandas().assign(reach=64)
        near = search(codes.where(F.spark_partition_id() == F.lit(first)), wanted).groupBy("query_id").agg(
            F.sort_array(F.collect_list("distance")).alias("far")).where(F.size("far") >= k)  # about k numbers a query
        known = {r.query_id: r.reach for r in near.select("query_id", F.get("far", F.lit(k - 1)).alias("reach")).collect()}
        part = search(codes, wanted.assign(reach=[known.get(q, 64) for q in wanted["id"]]))
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    best = found.distinct().withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "id", "distance")


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """For every hundredth embedding the ten whose sign codes are nearest, among all."""
    codes = load_table(spark, source, "embeddings").select(F.col("vec_id").alias("id"), sign_codes("embedding").alias("code"))
    return nearest_codes(codes, codes.where("id % 100 = 0")).withColumnRenamed("id", "vec_id")
