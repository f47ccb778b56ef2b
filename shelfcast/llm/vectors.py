"""Near-duplicate embeddings: spherical k-means cells, exact cosines within them, one representative per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.graph import components, star_edges
from shelfcast.session import shared_dir


def _unit_rows(column: pa.Array, size: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values /= np.abs(values).max(1, keepdims=True)  # keeps the squares of very large or small numbers finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """Unit centroids of unit rows by largest cosine; cells that lose all rows keep their place."""
    centroids = rows[np.random.default_rng(seed).permutation(len(rows))[:cells]].copy()
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


def _with_cells(vectors: DataFrame, centroids: np.ndarray, least_cosine: float) -> DataFrame:
    """A row for each cell where a vector is at home or can have a neighbour.

    Vectors within the cosine lie at most ``reach`` apart, so a neighbour's
    cell can only be one whose border with the vector's own is within reach.
    Vectors of another length than the centroids share one cell per length.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * least_cosine)) + 1e-6
    shared = vectors.sparkSession.sparkContext.broadcast(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        between = np.linalg.norm(centroids[:, None] - centroids[None], axis=2) if len(centroids) <= 512 else None
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                fits = part.column("size").to_numpy() == centroids.shape[1]
                other, part = part.filter(pa.array(~fits)), part.filter(pa.array(fits))
                if len(other):
                    yield pa.record_batch([*other.columns, pa.array(np.full(len(other), -1, np.int32)), pa.array(np.ones(len(other), bool))],
                                          [*batch.schema.names, "cell", "home"])
                if len(part):
                    near = _unit_rows(part.column("embedding"), centroids.shape[1]) @ centroids.T
                    home = near.argmax(1)
                    apart = between[home] if between is not None else np.sqrt(np.maximum(0, 2 - 2 * centroids[home] @ centroids.T))
                    row, cell = np.nonzero(near.max(1, keepdims=True) - near <= reach * apart + 1e-9)
                    yield pa.record_batch([*part.take(pa.array(row)).columns, pa.array(cell.astype(np.int32)), pa.array(cell == home[row])],
                                          [*batch.schema.names, "cell", "home"])

    return vectors.mapInArrow(run, "id long, label long, embedding array<float>, size int, copies long, cell int, home boolean")


def _compare(least_cosine: float):
    """Of one block: how many vectors each home vector links with, and edges that connect them."""

    def run(block: pa.Table) -> pa.Table:
        size = block["size"][0].as_py()
        probe = block["probe"].to_numpy()
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        rows = _unit_rows(block["embedding"].combine_chunks(), size)
        near = rows[probe] @ rows[~probe].T >= least_cosine
        near &= ids[probe][:, None] != ids[~probe][None]
        i, j = np.nonzero(near)
        links = near @ copies[~probe]
        linked = np.flatnonzero(links)
        a, b = star_edges(ids[probe][i], ids[~probe][j])
        none = lambda n: pa.nulls(n, pa.int64())
        return pa.table({"a": pa.array(np.concatenate([ids[probe][linked], a])),
                         "b": pa.chunked_array([none(len(linked)), pa.array(b, pa.int64())]).combine_chunks(),
                         "links": pa.chunked_array([pa.array(links[linked], pa.int64()), none(len(a))]).combine_chunks()})

    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98, cell_rows: int = 4000,
                           block_rows: int = 2000, fit_rows: int = 20000, most_cells: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of (vec_id, embedding, label).

    Vectors of equal, non-null label link at ``least_cosine`` or more. A null
    or zero vector, or one with a null or non-finite component, links with
    nothing. Equal vectors are compared once, whatever their number. Cells are
    fitted on about ``fit_rows`` vectors at most; all vectors are assigned and
    no link is lost at a cell's border. Cells larger than ``block_rows`` are
    compared in blocks on many tasks.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<float>")).withColumn(
        "key", F.when(usable & F.col("vec_id").isNotNull(), F.xxhash64("label", F.transform("embedding", lambda x: x + F.lit(0.0).cast("float")))))
    distinct = keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("label").alias("label"),
        F.any_value("embedding").alias("embedding")).withColumn("size", F.size("embedding")).checkpoint()
    rows = distinct.count()
    common = distinct.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    every = max(1, -(-rows // fit_rows))
    sample = distinct.where((F.col("size") == (common["size"] if common else 0)) & (F.pmod("key", F.lit(every)) == 0))
    sample = sample.orderBy("key").select("embedding").toArrow()["embedding"].combine_chunks()
    size = common["size"] if common else 1
    fitted = _unit_rows(sample, size) if len(sample) else np.eye(1, size)
    centroids = spherical_kmeans(fitted, min(most_cells, max(1, rows // cell_rows)))

    placed = _with_cells(distinct.select("id", "label", "embedding", "size", "copies"), centroids, least_cosine).checkpoint()
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count_if(F.col("home")) / block_rows).alias("probes"), F.ceil(F.count("*") / block_rows).alias("others"))
    placed = placed.join(blocks, cell)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every_block = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    carried = [*cell, "id", "embedding", "copies"]
    probes = placed.where("home").select(*carried, F.lit(True).alias("probe"), own("probes").alias("i"), every_block("others").alias("j"))
    others = placed.where("probes > 0").select(*carried, F.lit(False).alias("probe"), own("others").alias("j"), every_block("probes").alias("i"))
    found = probes.unionByName(others).groupBy(*cell, "i", "j").applyInArrow(_compare(least_cosine), "a long, b long, links long").checkpoint()

    links = found.where("links IS NOT NULL").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "id")
    result = distinct.select("key", "id", "copies").join(links, "id", "left").join(groups, "id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")).checkpoint()
    joined = keyed.select("vec_id", "key").join(result, "key", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"),
                         F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
