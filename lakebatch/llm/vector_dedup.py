"""Find embeddings that are almost equal, exactly, by walking pairs of cover trees.

Vectors of one label are ordered by their distance from a common pivot and cut into blocks; by the
triangle inequality only blocks whose distances come within the threshold can hold links. For each
such pair of blocks a task cuts both into slices, again by distance, and builds a cover tree of each:
levels of centres whose radii halve, each point belonging to a centre of every level. The trees of two
slices are walked level by level, and a pair of centres is followed only while their distance is within
both covering radii plus the threshold. What is left at the level of single points are the links. Equal
vectors are one point with a count.
"""

from __future__ import annotations

import dataclasses
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakebatch.llm.links import component_labels
from lakebatch.operators.graph import connected_components
from lakebatch.session import checkpoint_dir

COSINE = 0.98
# Vectors that move to a task together, and those of them that are compared at once.
BLOCK_ROWS = 1 << 14
SLICE_ROWS = 1024
# Distances from the pivot lie between 0 and 2 and are counted in steps of 2 / STEPS.
STEPS = 4096


def _cover_levels(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from coarse to fine: (centre indices, covering radii, each point's centre).

    The centres of a finer level are chosen within the groups of the level above. A level on which
    most points would be centres says nothing new and ends the tree; single points follow.
    """
    levels, group, radius = [], np.zeros(len(points), np.int64), 1.0
    while radius > 0.1 and len(points) > 32:
        centres, owner = [], np.full(len(points), -1, np.int64)
        for start in range(len(points)):
            if owner[start] >= 0:
                continue
            free = np.flatnonzero((owner < 0) & (group == group[start]))
            near = free[np.linalg.norm(points[free] - points[start], axis=1) <= radius]
            owner[near] = len(centres)
            centres.append(start)
            if len(centres) > len(points) // 3:
                return levels
        reach = np.zeros(len(centres))
        np.maximum.at(reach, owner, np.linalg.norm(points - points[centres][owner], axis=1))
        levels.append((np.array(centres), reach, owner))
        group, radius = owner, radius / 2
    return levels


@dataclasses.dataclass
class _Slice:
    """Points at similar distances (``away``) from the pivot, with their cover tree."""

    points: np.ndarray
    copies: np.ndarray
    away: np.ndarray
    units: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _slices(block: pa.Table, rows: int) -> list[_Slice]:
    block = block.sort_by([("away", "ascending"), ("point", "ascending")])
    units = block["unit"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    points, copies, away = (block[c].to_numpy() for c in ("point", "copies", "away"))
    parts = [slice(start, start + rows) for start in range(0, len(block), rows)]
    return [_Slice(points[p], copies[p], away[p], units[p], _cover_levels(units[p])) for p in parts]


def _near_pairs(a: _Slice, b: _Slice, cosine: float, reach: float) -> np.ndarray:
    """Which points of ``a`` and ``b`` have a cosine of at least ``cosine``."""
    alive = np.ones((len(a.points), len(b.points)), bool)
    for (ca, ra, oa), (cb, rb, ob) in zip(a.levels, b.levels):
        distance = np.sqrt(np.maximum(0, 2 - 2 * (a.units[ca] @ b.units[cb].T)))
        near = distance <= ra[:, None] + rb[None, :] + reach
        if not near.any():
            return np.zeros_like(alive)
        alive &= near[oa][:, ob]
    rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
    alive[np.ix_(rows, columns)] &= a.units[rows] @ b.units[columns].T >= cosine
    return alive


def _link_blocks(cosine: float, reach: float, slice_rows: int):
    """For two blocks: points with their number of links in two slices, and a point each is linked with there, directly or not."""
    def run(table: pa.Table) -> pa.Table:
        low, high = table["low"][0], table["high"][0]
        left = _slices(table.filter(pc.equal(table["block"], low)), slice_rows)
        if low == high:
            pairs = combinations_with_replacement(left, 2)
        else:
            pairs = product(left, _slices(table.filter(pc.equal(table["block"], high)), slice_rows))
        found = [(np.zeros(0, np.int64),) * 3]
        for a, b in pairs:
            if a.away[0] > b.away[-1] + reach or b.away[0] > a.away[-1] + reach:
                continue
            near = _near_pairs(a, b, cosine, reach)
            if a is b:
                np.fill_diagonal(near, False)
            rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
            if not len(rows):
                continue
            near = near[np.ix_(rows, columns)]
            points, links = a.points[rows], near @ b.copies[columns]
            if a is not b:
                points, links = np.concatenate([points, b.points[columns]]), np.concatenate([links, near.T @ a.copies[rows]])
                linked = np.zeros((len(points), len(points)), bool)
                linked[:len(rows), len(rows):] = near
                near = linked | linked.T
            found.append((points, points[component_labels(near)], links))
        return pa.table(dict(zip(["src", "dst", "links"], map(np.concatenate, zip(*found)))))
    return run


def near_equal_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       label_col: str = "label", cosine: float = COSINE) -> DataFrame:
    """One row per vector: (``id``, ``n_links``, ``component_id``).

    Two vectors link when their labels are equal and not null and their cosine, in double precision,
    is at least ``cosine``. Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing, nor do vectors of different lengths. ``n_links`` counts the other
    vectors linked directly, ``component_id`` is the smallest id reachable by links; repeated rows
    count as vectors of their own.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))
    usable = F.col("label").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    rows = rows.select("id", F.when(usable, F.struct("label", F.size("v").alias("width"))).alias("kind"), F.when(usable, F.transform("v", lambda x: x / F.col("norm"))).alias("unit"))
    rows = rows.withColumn("point", F.when(F.col("kind").isNotNull(), F.xxhash64("kind", "unit"))).checkpoint()
    points = rows.where("point is not null").groupBy("kind", "point").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), F.any_value("unit").alias("unit")
    )

    pivots = points.groupBy("kind").agg(F.min_by("unit", "point").alias("pivot"))
    away = F.sqrt(F.aggregate(F.zip_with("unit", "pivot", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    placed = points.join(pivots, "kind").select(
        "kind", "point", "copies", "first_id", "unit", away.alias("away"), F.floor(away * (STEPS / 2)).alias("step")
    )
    steps = placed.groupBy("kind", "step").agg(F.count("*").alias("here"))
    upto = Window.partitionBy("kind").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("before", F.coalesce(F.sum("here").over(upto), F.lit(0)))
    part = F.pmod(F.xxhash64("point"), F.ceil(F.col("here") / BLOCK_ROWS)) * BLOCK_ROWS
    placed = placed.join(steps, ["kind", "step"]).select(
        "kind", "point", "copies", "first_id", "unit", "away", F.floor((F.col("before") + part) / BLOCK_ROWS).alias("block")
    ).checkpoint()

    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6
    blocks = placed.groupBy("kind", "block").agg(F.min("away").alias("nearest"), F.max("away").alias("farthest")).checkpoint()
    others = blocks.select("kind", F.col("block").alias("high"), F.col("nearest").alias("n"), F.col("farthest").alias("f"))
    pairs = blocks.withColumnRenamed("block", "low").join(others, "kind").where(
        (F.col("low") <= F.col("high")) & (F.col("n") <= F.col("farthest") + reach) & (F.col("nearest") <= F.col("f") + reach)
    ).select("kind", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    links = placed.select("kind", "block", "point", "copies", "unit", "away").join(pairs, ["kind", "block"]).groupBy("kind", "low", "high").applyInArrow(
        _link_blocks(cosine, reach, SLICE_ROWS), "src long, dst long, links long"
    ).checkpoint()

    counts = links.groupBy(F.col("src").alias("point")).agg(F.sum("links").alias("links"))
    components = connected_components(links).withColumnRenamed("node", "point")
    named = placed.select("point", "copies", "first_id").join(counts, "point", "left").join(components, "point", "left")
    named = named.withColumn("component", F.coalesce("component", "point"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component").select(
        "point", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    return rows.select("id", "point").join(named, "point", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("point").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
