"""K-means over standardised numeric columns and one categorical column.

The category is treated as one-hot encoded, but the encoding is never built: the Euclidean distance
only needs each level's proportion within each cluster. Those proportions stay in a DataFrame, so
the category can have any cardinality.

A single k-means run often converges to a poor local optimum, and restarts on a large table are
expensive. Spark therefore first aggregates all points into a bounded number of grid cells, each
with its total weight and centroid, and the restarts run on those cells to find good initial
centroids. Lloyd's algorithm then runs over all points and converges in very few iterations.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    map_from_entries,
    rint,
    stddev_pop,
    struct,
    when,
)

from tallyhouse.sources.scratch import materialize

_FINEST_STEP, _COARSENING = 0.5, 1.5
_GRID_CELLS = 4096
# Number of most frequent levels that get their own grid cells. The other levels are each too rare
# to attract a centroid, so they share cells.
_GRID_LEVELS = 32
_RESTARTS = 24
_MAX_ITERATIONS = 100
# Convergence threshold: stop once at most this fraction of rows would change cluster.
_SETTLED = 0.005
# A squared distance below this is floating-point error: the point coincides with its centroid.
_ON_CENTRE = 1e-24


def assign_clusters(
    df: DataFrame, numeric_columns: Sequence[str], category: str, k: int, seed: int = 0
) -> DataFrame:
    """Add each row's ``cluster``, from 0 to ``k - 1``; the feature columns must have no nulls.

    Identical points share a cluster, and no cluster is empty given at least ``k`` distinct points.
    ``df`` is scanned three times, so materialize it first; the iterations only read its distinct
    points. Raises ``RuntimeError`` if they do not converge.
    """
    scaled_features = _standardise_features(df, numeric_columns)
    axes = list(scaled_features)
    features = df.withColumns(
        {"_level": col(category).cast("string"), **scaled_features}
    )
    weighted = features.groupBy("_level", *axes).agg(count("*").alias("weight"))
    points = materialize(weighted, "points")
    if points.isEmpty():
        return df.withColumn("cluster", lit(0))
    cells = _cluster_grid_cells(
        _aggregate_to_grid(points, axes), axes, k, np.random.default_rng(seed)
    )
    initial_centroids = _Centroids(df.sparkSession.createDataFrame(cells), axes)
    return (
        _run_lloyd_iterations(points, initial_centroids, k)
        .assign(features)
        .select(*df.columns, "cluster")
    )


def _standardise_features(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return a z-score expression per column, keyed by axis name; constant columns map to 0."""
    moments = df.agg(
        *[struct(avg(c), when(F.min(c) < F.max(c), stddev_pop(c))) for c in columns]
    ).first()
    return {
        f"_axis{i}": (col(columns[i]) - mean) / stddev if stddev else lit(0.0)
        for i, (mean, stddev) in enumerate(moments)
    }


def _centroid_aggregates(axes: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the total weight and centroid of weighted points."""
    means = [expr(f"sum({axis} * weight) / sum(weight) AS {axis}") for axis in axes]
    return [F.sum("weight").alias("weight"), *means]


class _Centroids:
    """Centroids of weighted points grouped by ``cluster``, and the fraction reassigned."""

    def __init__(
        self, assignments: DataFrame, axes: Sequence[str], has_moved: str = "true"
    ) -> None:
        moved_weight = expr(f"sum(if({has_moved}, weight, 0)) AS moved")
        level_stats = assignments.groupBy("cluster", "_level").agg(
            *_centroid_aggregates(axes), moved_weight
        )
        level_stats = materialize(level_stats, "centres")
        stat_exprs = (
            "sum(nvl2(_level, pow(weight, 2), 0)) / pow(sum(weight), 2) AS squared_shares",
            "sum(moved) AS moved",
        )
        self.axes = axes
        self.means = (
            level_stats.groupBy("cluster")
            .agg(*_centroid_aggregates(axes), *map(expr, stat_exprs))
            .collect()
        )
        self.share_moved = sum(m.moved for m in self.means) / sum(
            m.weight for m in self.means
        )
        self._levels = level_stats.groupBy("_level").agg(
            map_from_entries(collect_list(struct("cluster", "weight"))).alias(
                "_weights"
            )
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Add the nearest centroid's ``cluster`` id and the squared ``_distance`` to it."""
        candidates = []
        for mean in self.means:
            proportion = (
                f"coalesce(try_element_at(_weights, {mean.cluster}), 0) / {mean.weight}"
            )
            terms = [f"(1 - 2 * {proportion} + {mean.squared_shares}d)"]
            terms += [f"pow({axis} - ({mean[axis]}d), 2)" for axis in self.axes]
            candidates.append(
                f"struct({' + '.join(terms)} AS _distance, {mean.cluster} AS cluster)"
            )
        return (
            points.join(self._levels, "_level", "left")
            .withColumn("_nearest", expr(f"array_min(array({', '.join(candidates)}))"))
            .select(*points.columns, "_nearest.*")
        )


def _run_lloyd_iterations(
    points: DataFrame, centroids: _Centroids, k: int
) -> _Centroids:
    """Run Lloyd's algorithm, one pass per iteration, until the cluster assignments converge."""
    previous = None
    for _ in range(_MAX_ITERATIONS):
        previous_assignments = (
            previous.assign(points)
            if previous
            else points.withColumn("cluster", lit(-1))
        )
        assignments = centroids.assign(
            previous_assignments.select(
                *points.columns, col("cluster").alias("earlier")
            )
        )
        updated = _Centroids(
            assignments, centroids.axes, has_moved="cluster != earlier"
        )
        if updated.share_moved <= _SETTLED:
            return previous
        previous, centroids = centroids, updated
        empty_clusters = set(range(k)) - {mean.cluster for mean in updated.means}
        seed_candidates = assignments.filter(col("_distance") > _ON_CENTRE)
        if empty_clusters and not seed_candidates.isEmpty():
            farthest = seed_candidates.orderBy(
                desc("_distance"), *points.columns
            ).limit(1)
            new_seed = farthest.withColumn("cluster", lit(min(empty_clusters)))
            previous = None
            centroids = _Centroids(assignments.union(new_seed), centroids.axes)
    raise RuntimeError(f"the clusters did not settle in {_MAX_ITERATIONS} iterations")


def _aggregate_to_grid(points: DataFrame, axes: Sequence[str]) -> pa.Table:
    """Aggregate all points into a grid, coarsening it until at most ``_GRID_CELLS`` remain."""
    levels = points.groupBy("_level").agg(F.sum("weight").alias("weight"))
    top_levels = [
        row[0] for row in levels.orderBy(desc("weight"), "_level").take(_GRID_LEVELS)
    ]
    level = when(col("_level").isin(top_levels), col("_level")).alias("_level")
    step = _FINEST_STEP
    while True:
        cell = array(*[rint(col(axis) / step) for axis in axes]).alias("cell")
        cells = (
            points.groupBy(level, cell)
            .agg(*_centroid_aggregates(axes))
            .orderBy("_level", "cell")
        )
        collected = cells.limit(_GRID_CELLS + 1).drop("cell").toArrow()
        if collected.num_rows <= _GRID_CELLS:
            return collected
        step *= _COARSENING


def _cluster_grid_cells(
    cells: pa.Table, axes: Sequence[str], k: int, random: np.random.Generator
) -> pa.Table:
    """Add each grid cell's ``cluster`` from the k-means restart with the lowest cost."""
    levels = cells["_level"].combine_chunks().dictionary_encode()
    one_hot = levels.indices.fill_null(-1).to_numpy()[:, None] == range(
        len(levels.dictionary)
    )
    vectors = np.column_stack([*(cells[axis].to_numpy() for axis in axes), one_hot])
    weights = cells["weight"].to_numpy().astype(float)
    runs = (
        _restart(vectors, weights, min(k, len(cells)), random) for _ in range(_RESTARTS)
    )
    _, labels = min(runs, key=lambda run: run[0])
    return cells.append_column("cluster", pa.array(labels))


def _restart(
    vectors: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the grid cells and return the cost and each cell's label."""
    squared_norms = (vectors**2).sum(axis=1)[:, None]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        squared = (
            squared_norms - 2 * (vectors @ centroids.T) + (centroids**2).sum(axis=1)
        )
        return np.maximum(squared, _ON_CENTRE)

    seed_indices, sampling_weights = [], weights
    for _ in range(k):
        seed_indices.append(
            random.choice(len(vectors), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(vectors[seed_indices]).min(
            axis=1
        )
    distances = squared_distances(vectors[seed_indices])
    for _ in range(_MAX_ITERATIONS):
        labels = distances.argmin(axis=1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        distances = squared_distances(
            member_weights @ vectors / member_weights.sum(axis=1)[:, None]
        )
        if np.array_equal(distances.argmin(axis=1), labels):
            break
    return weights @ distances.min(axis=1), distances.argmin(axis=1)
