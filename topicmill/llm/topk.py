"""Exact top-k search by inner product: a Voronoi kNN join.

Vectors are lifted so that the nearest vector is the one with the largest inner product
(one more component makes all data vectors equally long). Queries and data are assigned
to the nearest of a few pivots. From summaries of the cells, each query cell gets an upper
bound on the distance to its k-th answer, and a data vector is copied to a query cell only
when the triangle inequality leaves it a chance. Cells are solved locally, in slices of
bounded size, and the slices' answers are merged.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicmill.session import staged

from .corpus import SAMPLE_SEED, read_table

PIVOTS = 12
SLICE_ROWS = 50_000
QUERY_ROWS = 4_000
SCALE = 1024
EXACT = float(1 << 53)
SLACK = 1e-6


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with components floor(scale * x). Vectors that are null, empty or hold null, NaN or infinite components go."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size("embedding") > 0) & F.col("vec_id").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector")
    )


def _assigned(vectors: DataFrame, pivots: np.ndarray, longest: float, lifted: bool) -> DataFrame:
    """``vectors`` with the number of the nearest pivot (``cell``) and the distance to it (``off``)."""

    def assign(batches):
        for rows in batches:
            x = np.stack(rows["vector"].to_numpy()).astype(float) if len(rows) else np.zeros((0, pivots.shape[1] - 1))
            squares = (x**2).sum(axis=1)
            height = np.sqrt(np.maximum(longest - squares, 0.0)) if lifted else np.zeros(len(x))
            x = np.column_stack([x, height])
            apart = np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1), 0.0))
            yield rows.assign(cell=apart.argmin(axis=1).astype(np.int32), off=apart.min(axis=1))

    return vectors.mapInPandas(assign, f"{vectors.schema.simpleString()[7:-1]},cell:int,off:double")


def _limits(queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query cell, data cell, least distance to the data pivot that a useful vector has), where any can be useful.

    Made from one summary row a query cell and the k + 1 ids nearest to each data pivot
    (one more than k, as a query's own id is no answer).
    """
    reach = {r["cell"]: r["far"] for r in queries.groupBy("cell").agg(F.max("off").alias("far")).collect()}
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("off"))
    ids = data.groupBy("vec_id").agg(F.min(F.struct("off", "cell")).alias("nearest")).select("nearest.*")
    near = ids.withColumn("rank", rank).where(F.col("rank") <= k + 1).collect()
    far = {r["cell"]: r["far"] for r in data.groupBy("cell").agg(F.max("off").alias("far")).collect()}
    apart = np.sqrt(np.maximum(((pivots[:, None] - pivots[None]) ** 2).sum(axis=2), 0.0))
    limits = []
    for cell, radius in reach.items():
        bounds = sorted(radius + apart[cell, r["cell"]] + r["off"] for r in near)
        bound = bounds[k] if len(bounds) > k else np.inf
        for other, extent in far.items():
            least = apart[cell, other] - radius - bound
            slack = SLACK * (1 + apart[cell, other] + radius)
            if extent >= least - slack:
                limits.append((cell, other, float(least - slack)))
    return limits


def best_matches(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of ``data`` (ordered by id) for each query, ties to the smaller id, without the query's own id."""
    largest = np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * max(1, queries.shape[1])
    kind = np.float64 if largest < EXACT else np.int64  # floats multiply faster and are exact below 2**53
    scores = (queries.astype(kind) @ data.astype(kind).T).astype(np.int64)
    found = []
    for query, row in zip(query_ids, scores, strict=True):
        at = np.flatnonzero(data_ids != query)
        own = row[at]
        if len(own) > k:
            cut = np.partition(own, len(own) - k)[len(own) - k]
            above = np.flatnonzero(own > cut)
            picked = np.concatenate([above, np.flatnonzero(own == cut)[: k - len(above)]])
            at, own = at[picked], own[picked]
        found.append(pd.DataFrame({"query_id": query, "vec_id": data_ids[at], "score": own}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(queries: DataFrame, data: DataFrame, k: int = 10, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of ``data`` with the largest inner product for each query.

    Both frames have ``vec_id`` (long) and ``vector`` (array of long, of one length). A query's own id is no
    answer; ties go to the smaller vec_id; queries with fewer than k answers return all. Repeated rows
    count once. Different vectors under one id all compete, and as queries share their k answers.
    The result is exact.
    """
    spark = data.sparkSession
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    data = staged(data.select("vec_id", "vector").distinct(), "vectors")
    queries = staged(queries.select("vec_id", "vector").distinct(), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = data.agg(F.count("*").alias("n"), F.max(square).alias("longest")).first()
    n_queries = queries.count()
    if not size["n"] or not n_queries:
        return empty
    longest = size["longest"]
    chosen = data.orderBy(F.xxhash64("vec_id", F.lit(SAMPLE_SEED)), "vec_id").limit(pivots).collect()
    centres = np.array([r["vector"] for r in chosen], float)
    centres = np.column_stack([centres, np.sqrt(np.maximum(longest - (centres**2).sum(axis=1), 0.0))])
    data = _assigned(data, centres, longest, lifted=True)
    queries = _assigned(queries, centres, longest, lifted=False)
    limits = spark.createDataFrame(_limits(queries, data, centres, k), "query_cell int, cell int, least double")

    # each query cell is solved in slices of the data and blocks of the queries, all of bounded size
    slices = max(ceil(size["n"] / SLICE_ROWS), 2 * spark.sparkContext.defaultParallelism)
    blocks = ceil(n_queries / QUERY_ROWS)
    useful = data.join(F.broadcast(limits), "cell").where("off >= least").select(
        F.col("query_cell").alias("cell"), F.pmod(F.xxhash64("vec_id"), F.lit(slices)).alias("slice"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector",
    )
    asked = queries.select(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slices - 1).cast("long"))).alias("slice"),
        F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "vector",
    )

    def solve(own: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if own.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        rows = rows.sort_values("vec_id")
        return best_matches(
            np.stack(own["vector"].to_numpy()), own["vec_id"].to_numpy(),
            np.stack(rows["vector"].to_numpy()), rows["vec_id"].to_numpy(), k,
        )

    key = ["cell", "slice", "block"]
    found = asked.groupBy(key).cogroup(useful.groupBy(key)).applyInPandas(solve, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
