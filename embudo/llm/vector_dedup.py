"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors of a label again and again at the median of a
random projection. Vectors close to a split go to both sides, so close pairs
seldom part. Vectors are compared within the leaves, in double precision, and
linked vectors form connected components. Equal vectors are one node from the
start. A pair that meets in several leaves counts in the first of them only, so
links are counted without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embudo.llm.common import join_groups, read_table, written
from embudo.llm.components import components


def projections(vectors: DataFrame, *, trees: int, depth: int, seed: int = 5) -> DataFrame:
    """`id, label, vector, along`: unit vectors as bytes of doubles and their
    random projections, `depth` for each tree. Vectors that are null, zero or
    hold null or non-finite components have null in both."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            units, along = [], []
            for item in batch.column(2).to_pylist():
                vector = np.array([np.nan if x is None else x for x in item or [0]], np.float64)
                norm = np.linalg.norm(vector)
                if not np.isfinite(norm) or norm == 0:
                    units.append(None)
                    along.append(None)
                    continue
                size = len(vector)
                if size not in planes:
                    plane = np.random.default_rng(seed).standard_normal((size, trees * depth))
                    planes[size] = plane / np.linalg.norm(plane, axis=0) * np.sqrt(size)
                unit = vector / norm
                units.append(unit.tobytes())
                along.append((unit @ planes[size]).reshape(trees, depth).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(units, pa.binary()), pa.array(along, pa.list_(pa.list_(pa.float32())))],
                ["id", "label", "vector", "along"],
            )

    return vectors.mapInArrow(project, "id long, label long, vector binary, along array<array<float>>")


def grow(nodes: DataFrame, *, depth: int, leaf_size: int, spill: float) -> DataFrame:
    """`id, leaf` for every leaf of every tree a vector falls into.

    `nodes` has `id, label, along`. Nodes of up to `leaf_size` vectors are
    leaves, as are nodes that lie within the spill zone almost whole, which no
    split would make smaller.
    """
    points = nodes.select("id", "label", F.posexplode("along").alias("tree", "along"))
    points = points.select("id", F.xxhash64("label", "tree").alias("node"), "along")
    leaves = None
    for level in range(depth):
        along = F.element_at("along", level + 1)
        spread = F.percentile_approx(along, [0.1, 0.5, 0.9], 1000).alias("at")
        cuts = points.groupBy("node").agg(F.count("*").alias("size"), spread)
        splits = (F.col("size") > leaf_size) & (F.col("at")[2] - F.col("at")[0] > 4 * spill)
        cut = written(points.join(cuts.select("node", F.when(splits, F.col("at")[1]).alias("cut")), "node"), "tree-level")
        done = cut.where("cut IS NULL").select("id", F.col("node").alias("leaf"))
        leaves = done if leaves is None else leaves.unionByName(done)
        sides = F.array_compact(F.array(F.when(along <= F.col("cut") + spill, 0), F.when(along > F.col("cut") - spill, 1)))
        points = cut.where("cut IS NOT NULL").withColumn("side", F.explode(sides))
        points = points.select("id", F.xxhash64("node", "side").alias("node"), "along")
        if cut.where("cut IS NOT NULL").isEmpty():
            return leaves
    return leaves.unionByName(points.select("id", F.col("node").alias("leaf")))


def compare(leaves: DataFrame, nodes: DataFrame, *, cosine: float, block: int = 512) -> DataFrame:
    """`id, other, links`: for each vector and leaf, the number of vectors newly
    linked there and one vector of the same linked group (or itself).

    `nodes` has `id, vector, copies`. Large leaves are divided into blocks, and
    each pair of blocks is one group.
    """
    places = leaves.groupBy("id").agg(F.sort_array(F.collect_set("leaf")).alias("leaves"))
    sizes = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    rows = leaves.join(sizes, "leaf").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("leaf", "id", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    rows = rows.join(nodes.select("id", "vector", "copies").join(places, "id"), "id")

    def link(table: pa.Table) -> pa.Table:
        ids, copies, own = (table[name].to_numpy() for name in ("id", "copies", "own"))
        leaf, i, j = (table[name][0].as_py() for name in ("leaf", "i", "j"))
        vectors = [np.frombuffer(item) for item in table["vector"].to_pylist()]
        lengths = np.array([len(vector) for vector in vectors])
        near = np.zeros((len(ids), len(ids)), bool)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            held = np.array([vectors[k] for k in at])
            near[np.ix_(at, at)] = held @ held.T >= cosine
        np.fill_diagonal(near, False)
        if i != j:
            near &= own[:, None] != own
        a, b = np.nonzero(near)
        # Pairs that also meet in an earlier leaf have been counted there.
        earlier = [[x for x in item if x < leaf] for item in table["leaves"].to_pylist()]
        column = {x: k for k, x in enumerate({x for item in earlier for x in item})}
        member = np.zeros((len(ids), len(column)), np.float32)
        member[np.repeat(np.arange(len(ids)), list(map(len, earlier))), [column[x] for item in earlier for x in item]] = 1
        fresh = (member @ member.T)[a, b] == 0
        links = np.bincount(a[fresh], copies[b[fresh]], len(ids)).astype(np.int64)
        least, before = ids.copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, a, before[b])
        linked = near.any(axis=1)
        return pa.table({"id": ids[linked], "other": least[linked], "links": links[linked]})

    return rows.groupBy("leaf", "i", "j").applyInArrow(link, "id long, other long, links long")


def near_vectors(
    vectors: DataFrame,
    *,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = 0.93,
    trees: int = 8,
    depth: int = 24,
    leaf_size: int = 512,
    spill: float = 0.2,
) -> DataFrame:
    """`id, n_links, component_id` for every vector: how many other vectors of
    its label have a cosine of at least `cosine` with it, and the smallest
    identifier that can be reached over such links, its own included.

    Null, zero and non-finite vectors and those without label link with
    nothing, and vectors of different length link with each other neither.
    `spill` is the half width of the zone around a split that goes to both
    sides, in standard deviations of a projection. Identifiers must be unique
    and not null. An empty table gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    ready = written(projections(rows, trees=trees, depth=depth), "projections")
    usable = ready.where("vector IS NOT NULL AND label IS NOT NULL").withColumn("key", F.sha2("vector", 256))
    groups = usable.groupBy("label", "key").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.min_by("vector", "id").alias("vector"), F.min_by("along", "id").alias("along")
    )
    groups = written(groups.withColumn("key", F.concat_ws("-", "label", "key")), "distinct-vectors")
    nodes = groups.withColumnRenamed("node", "id")
    leaves = written(grow(nodes, depth=depth, leaf_size=leaf_size, spill=spill).distinct(), "leaves")
    found = written(compare(leaves, nodes, cosine=cosine), "vector-links")
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    parts = components(found, "id", "other")
    about = groups.select("key", F.col("node").alias("id"), "copies").join(linked, "id", "left").join(parts, "id", "left")
    about = about.select(
        "key", "copies",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    members = usable.select("id", F.concat_ws("-", "label", "key").alias("key"))
    counted = join_groups(members, written(about, "vector-groups"), "key", "copies", ready.count())
    alone = ready.where("vector IS NULL OR label IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return counted.select("id", "n_links", "component_id").unionByName(alone)


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings that are near copies of others of their label, and which of
    each group stays."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
