"""Vectors that point almost the same way, found within cells of spherical k-means.

Centroids are fitted on a bounded sample; every vector then lives in the cell
of its nearest centroid. A vector is compared with the residents of its own
cell and of every cell that can hold a neighbour: a neighbour lives across the
plane halfway between two centroids only if the vector is close to that plane.
No link is missed. Cosines come from blocks of matrix products; large cells are split into
blocks that are compared in tasks of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuelake.llm.components import name_groups
from venuelake.llm.storage import stored

#: Most vectors that centroids are fitted on.
SAMPLE_SIZE = 20_000

#: Vectors per cell aimed at, and most centroids.
CELL_SIZE, MOST_CELLS = 2_000, 512

#: Vectors of a block of residents, and rows of one matrix product.
BLOCK_SIZE, PRODUCT_ROWS = 4_096, 512


def unit_vectors(column: pa.Array) -> np.ndarray:
    """Rows scaled to length 1 in double precision; the column holds usable vectors of one width."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 15) -> np.ndarray:
    """Unit centroids of at most ``cells`` cells, by Lloyd's steps on the sphere."""
    draw = np.random.default_rng(3)
    centres = vectors[draw.permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return np.unique(centres, axis=0)


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and which cells can hold neighbours of it.

    The angle from a vector to the plane between two centroids has the sine
    ``lead / gap``; a neighbour beyond the plane is at least that angle away.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    gaps = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
    lead = near[np.arange(len(vectors)), home][:, None] - near
    reach = np.sqrt(1 - least_cosine**2) if least_cosine > 0 else 1.0
    return home, lead <= reach * gaps + 1e-9


def _usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, embedding, node)``; node is null for vectors that link with nothing."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = []
            for label, vector in zip(batch.column(1).to_pylist(), batch.column(2), strict=True):
                values = None
                if label is not None and vector.is_valid and not vector.values.null_count:
                    values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) + 0.0
                fine = values is not None and np.isfinite(values).all() and values.any()
                key = f"{label}:{len(values)}:".encode() + values.tobytes() if fine else b""
                nodes.append(hashlib.blake2b(key, digest_size=16).digest() if fine else None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.binary())], ["vec_id", "label", "embedding", "node"])

    rows = vectors.select("vec_id", "label", "embedding")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return stored(rows.mapInArrow(name, f"{kinds}, node binary"), "vectors")


def _components(linked: np.ndarray, size: int) -> np.ndarray:
    """Least index reachable for each of ``size`` items; ``linked`` has pairs, both ways."""
    labels = np.arange(size)
    order = np.argsort(linked[0], kind="stable")
    left, right = linked[0][order], linked[1][order]
    items, begins = np.unique(left, return_index=True)
    while len(items):
        after = labels.copy()
        after[items] = np.minimum(labels[items], np.minimum.reduceat(labels[right], begins))
        after = after[after]
        if (after == labels).all():
            break
        labels = after
    return labels


def _compare(group: pa.Table, least_cosine: float) -> pa.Table:
    """Links of the visitors of a group with its residents; a vector may be there as both."""
    vectors = unit_vectors(group["embedding"].combine_chunks())
    nodes, copies = group["node"].to_pylist(), group["copies"].to_numpy()
    index = {node: k for k, node in enumerate(nodes)}
    item = np.array([index[node] for node in nodes], dtype=np.int64)
    is_resident = group["resident"].to_numpy(zero_copy_only=False)
    residents, visitors = np.flatnonzero(is_resident), np.flatnonzero(~is_resident)
    links, labels = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    for start in range(0, len(visitors), PRODUCT_ROWS):
        rows = visitors[start : start + PRODUCT_ROWS]
        near = vectors[rows] @ vectors[residents].T >= least_cosine
        near &= item[rows][:, None] != item[residents]
        links[item[rows]] = near @ copies[residents]
        a, b = np.nonzero(near)
        pairs = np.unique(np.stack([labels[item[rows[a]]], labels[item[residents[b]]]]), axis=1)
        if pairs.size:
            labels = _components(np.concatenate([pairs, pairs[::-1]], axis=1), len(nodes))[labels]
    keep = np.flatnonzero((links > 0) | (labels != np.arange(len(nodes))))
    roots = pa.array([nodes[k] for k in labels[keep]], pa.binary())
    return pa.table({"node": pa.array([nodes[k] for k in keep], pa.binary()), "root": roots, "links": links[keep]})


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93) -> DataFrame:
    """Group vectors of equal label whose cosine is ``least_cosine`` or more.

    Reads ``vec_id``, ``label`` and ``embedding``; returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable, its own included) and ``kept`` (whether it
    is that one). Vectors without a label, null, all zero, or with null or
    non-finite components link with nothing, and neither do vectors of
    different width. Equal vectors are compared once.
    """
    named = _usable(vectors)
    classes = stored(
        named.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("label").alias("label"),
            F.first("embedding").alias("embedding"),
        )
        .withColumn("width", F.size("embedding")),
        "vector-classes",
    )
    centres = {}
    sizes = classes.groupBy("width", "label").count().groupBy("width").agg(F.max("count").alias("most"))
    for row in sizes.collect():  # embeddings have one width, or a few
        width, cells = row["width"], min(MOST_CELLS, -(-row["most"] // CELL_SIZE))
        sample = classes.where(F.col("width") == width).orderBy(F.xxhash64("node"), "node").limit(SAMPLE_SIZE)
        centres[width] = spherical_kmeans(unit_vectors(sample.select("embedding").toArrow()["embedding"].combine_chunks()), cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(1).to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.take(pa.array(np.flatnonzero(widths == width)))
                home, visits = cells_to_visit(unit_vectors(part.column(2)), centres[width], least_cosine)
                cells = pa.array([np.flatnonzero(v) for v in visits], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(home, pa.int32()), cells], ["node", "home", "visits"])

    placed = classes.select("node", "width", "embedding").mapInArrow(place, "node binary, home int, visits array<int>")
    placed = stored(placed.join(classes, "node"), "placed-vectors")
    cell = ["label", "width", "home"]
    blocks = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_SIZE).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    each_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    content = ["node", "copies", "embedding"]
    # A cell of n blocks is n * n groups: each block of residents with each share of the visitors.
    residents = placed.join(blocks, cell).select(
        *cell, own_block.alias("block"), F.explode(each_block).alias("share"), *content, F.lit(True).alias("resident")
    )
    visitors = placed.select("label", "width", F.explode("visits").alias("home"), *content).join(blocks, cell)
    visitors = visitors.select(
        *cell, F.explode(each_block).alias("block"), own_block.alias("share"), *content, F.lit(False).alias("resident")
    )
    searched = stored(
        residents.unionByName(visitors)
        .groupBy(*cell, "block", "share")
        .applyInArrow(lambda group: _compare(group, least_cosine), "node binary, root binary, links long"),
        "compared-vectors",
    )
    groups = name_groups(classes, searched, "first_id", "component_id")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return named.join(groups, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
