"""Nearest neighbours by largest inner product, searched in a low-dimensional projection.

One more component makes all vectors equally long, so that the largest inner product is
the smallest distance.  A random Gaussian projection to few dimensions is stable: the squared
projected distance of two vectors, divided by their true one, has a chi-square
distribution.  A kd-tree over the projections yields a query's neighbours from near to
far.  They are verified on the full vectors until the next one lies so far away in the
projection that a better neighbour would be there with less than a set probability.

The tree's top levels deal the vectors to blocks of bounded size, one task each; the lower
levels are built in the block.  A query first searches the block it lies in, and then,
knowing how good a neighbour must be, all blocks that the stopping test does not exclude.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import new_run_dir
from marketlens.sources.sinks import materialize

DIMENSIONS = 8
BLOCK_ROWS = 8_192
LEAF_ROWS = 256
QUERY_ROWS = 4_096
SAMPLE_ROWS = 20_000
ROUNDING = 1e-9
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def chi_square_bound(probability: float, dimensions: int) -> float:
    """The value that a chi-square variable stays below with ``probability``; ``dimensions``
    must be even."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))

    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


def split_tree(points: np.ndarray, leaves: int) -> list[tuple[int, float, int, int]]:
    """A kd-tree's inner nodes ``(axis, value, left, right)``: each splits its points at the
    median of their widest axis.  A child below 0 is leaf ``-child - 1``."""
    nodes: list[tuple[int, float, int, int]] = []
    count = 0

    def grow(part: np.ndarray, leaves: int) -> int:
        nonlocal count
        if leaves <= 1 or len(part) < 2 or not np.ptp(part, axis=0).max():
            count += 1
            return -count
        axis = int(np.ptp(part, axis=0).argmax())
        value = float(np.median(part[:, axis]))
        left = part[:, axis] < value
        if not left.any():
            value = float(np.nextafter(value, np.inf))
            left = part[:, axis] < value
        at = len(nodes)
        nodes.append((axis, value, 0, 0))
        nodes[at] = (axis, value, grow(part[left], leaves // 2), grow(part[~left], leaves - leaves // 2))
        return at

    grow(points, leaves)
    return nodes


def leaf_of(nodes: list[tuple[int, float, int, int]], points: np.ndarray) -> np.ndarray:
    """The leaf in which each point lies."""
    at = np.zeros(len(points), dtype=np.int64) if nodes else np.full(len(points), -1)
    while (inner := at >= 0).any():
        for k in np.unique(at[inner]):
            axis, value, left, right = nodes[k]
            here = np.flatnonzero(at == k)
            at[here] = np.where(points[here, axis] < value, left, right)
    return -at - 1


def search_block(ids: np.ndarray, vectors: np.ndarray, projected: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, query_points: np.ndarray, least: np.ndarray, longest: float, k: int,
                 bound: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best of a block that score at least ``least``; ties go to the
    smaller id."""
    leaf = leaf_of(split_tree(projected, -(-len(ids) // LEAF_ROWS)), projected)
    order = np.argsort(leaf, kind="stable")
    begins = np.flatnonzero(np.r_[True, np.diff(leaf[order]) > 0])
    ends = np.r_[begins[1:], len(order)]
    ids, vectors, projected = ids[order], vectors[order], projected[order]
    low, high = np.minimum.reduceat(projected, begins), np.maximum.reduceat(projected, begins)
    for query_id, query, point, score in zip(query_ids, queries, query_points, least):
        away = (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)
        length = longest ** 2 + float(query @ query)
        best_ids, best = np.zeros(0, dtype=np.int64), np.zeros(0)
        for n in np.argsort(away, kind="stable"):
            # Squared distance and inner product of equally long vectors belong together.
            if away[n] > bound * max(length - 2 * score, 0) + ROUNDING * length:
                break
            found = vectors[begins[n]:ends[n]] @ query
            good = begins[n] + np.flatnonzero((found >= score - ROUNDING * length) & (ids[begins[n]:ends[n]] != query_id))
            if not len(good):
                continue
            best_ids = np.r_[best_ids, ids[good]]
            # A matrix product rounds by a row's place; these sums are equal for equal vectors.
            best = np.r_[best, (vectors[good] * query).sum(axis=1)]
            if len(best) > k:
                top = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[top], best[top]
            if len(best) == k:
                score = max(score, best.min())
        yield int(query_id), best_ids, best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding", probability: float = 0.97, seed: int = 11) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row of ``queries`` the ``k`` vectors with
    the largest inner product, itself excluded, best first, ties to the smaller id.

    A true neighbour is missed with probability 1 - ``probability`` at most; scores are
    exact, in double precision.  Rows take no part if their id or vector is null, or if the
    vector is zero, holds null or non-finite components, or has another length than most valid
    ones (the longer of two equally frequent lengths counts).  Rows that repeat an id are separate candidates of the same name.
    The tree's top levels are fitted to the projections of at most 20,000 rows, chosen by a
    hash of their id; every row is indexed.
    """
    spark = vectors.sparkSession
    at = new_run_dir(spark, "neighbors")

    def valid(rows: DataFrame) -> DataFrame:
        values = F.col(vector_col).cast("array<double>")
        rows = rows.select(F.col(id_col).cast("long").alias("vec_id"), values.alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where("vec_id is not null and vector is not null").where(
            sound & F.exists("vector", lambda x: x != 0))

    every = valid(vectors)
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    stats = (every.select(F.size("vector").alias("size"), norm.alias("norm")).groupBy("size")
             .agg(F.count("*").alias("rows"), F.max("norm").alias("norm")).orderBy(F.desc("rows"), F.desc("size")).first())
    if stats is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, longest = stats["size"], stats["rows"], math.sqrt(stats["norm"])
    every = every.where(F.size("vector") == size)
    asked = valid(queries).where(F.size("vector") == size)
    directions = np.random.default_rng(seed).normal(size=(size + 1, DIMENSIONS))
    bound = chi_square_bound(probability, DIMENSIONS)

    def project(full: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(full)) if query else np.sqrt(np.maximum(longest ** 2 - (full * full).sum(axis=1), 0))
        return np.c_[full, rest] @ directions

    sample = every.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    tree = split_tree(project(np.stack(sample["vector"]), False), -(-rows // BLOCK_ROWS))

    def place(query: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    full = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, size)
                    points = project(full, query)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("vec_id"), batch.column("vector"), pa.array(list(points)),
                         pa.array(leaf_of(tree, points))], ["vec_id", "vector", "point", "cell"])
        return run

    schema = "vec_id long, vector array<double>, point array<double>, cell long"
    placed = materialize(spark, every.mapInArrow(place(False), schema), f"{at}/placed")
    asked = materialize(spark, asked.mapInArrow(place(True), schema), f"{at}/asked")
    # A cell grows past a block's size if many vectors are equal; its rows are dealt to
    # several blocks then.  One row for each cell reaches the driver.
    axes = [f(F.col("point")[i]).alias(f"{name}{i}") for i in range(DIMENSIONS)
            for name, f in (("low", F.min), ("high", F.max))]
    cells = {c["cell"]: c for c in placed.groupBy("cell").agg(F.count("*").alias("rows"), *axes).collect()}
    names = sorted(cells)
    lows, highs = (np.array([[cells[c][f"{side}{i}"] for i in range(DIMENSIONS)] for c in names])
                   for side in ("low", "high"))
    parts = {c: -(-cells[c]["rows"] // BLOCK_ROWS) for c in names}
    part_count = F.element_at(F.create_map(*[F.lit(int(x)) for c in names for x in (c, parts[c])]), F.col("cell").cast("int"))
    blocks = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), part_count).cast("int"))

    def visits(first: bool):
        """The blocks that a query has to search, with the score that counts there."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for row in batch.itertuples(index=False):
                    query = np.asarray(row.vector)
                    away = (np.maximum(np.maximum(lows - row.point, row.point - highs), 0) ** 2).sum(axis=1)
                    if first:
                        chosen, least = [int(away.argmin())], -np.inf
                    else:
                        least = -np.inf if row.least is None or math.isnan(row.least) else row.least
                        length = longest ** 2 + float(query @ query)
                        chosen = np.flatnonzero(away <= bound * max(length - 2 * least, 0) + ROUNDING * length)
                    out += [(row.vec_id, row.vector, row.point, least, names[c], part)
                            for c in chosen for part in range(parts[names[c]])]
                yield pd.DataFrame(out, columns=["vec_id", "vector", "point", "least", "cell", "part"])
        return run

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(left) and len(right):
            found = search_block(left["vec_id"].to_numpy(), np.stack(left["vector"]), np.stack(left["point"]),
                                 right["vec_id"].to_numpy(), np.stack(right["vector"]), np.stack(right["point"]),
                                 right["least"].to_numpy(), longest, k, bound)
            out = [pd.DataFrame({"query_id": q, "vec_id": i, "score": s}) for q, i, s in found] or out
        return pd.concat(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    def pass_over(sent: DataFrame) -> DataFrame:
        """Search the blocks that queries are sent to.  A block is copied only if more than
        ``QUERY_ROWS`` queries reach it, once for each further group of that size."""
        keys = ["cell", "part"]
        turns = sent.groupBy(*keys).agg(F.ceil(F.count("*") / QUERY_ROWS).alias("turns"))
        turns = F.broadcast(turns)  # one row for each block, as many as the driver knows
        held = blocks.join(turns, keys).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)))
        sent = sent.join(turns, keys).withColumn("turn", F.pmod(F.xxhash64("vec_id"), "turns"))
        keys = [*keys, "turn"]
        return (held.drop("turns").groupBy(*keys).cogroup(sent.drop("turns").groupBy(*keys))
                .applyInPandas(search, FOUND_SCHEMA))

    sent_schema = "vec_id long, vector array<double>, point array<double>, least double, cell long, part int"
    nth = (pass_over(asked.mapInPandas(visits(True), sent_schema)).groupBy("query_id")
           .agg(F.min("score").alias("least"), F.count("*").alias("found")).where(F.col("found") >= k)
           .select(F.col("query_id").alias("vec_id"), "least"))
    known = materialize(spark, nth, f"{at}/least")
    found = pass_over(asked.join(known, "vec_id", "left").mapInPandas(visits(False), sent_schema))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("worse"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"),
                    (-F.col("hit.worse")).alias("score")))
