"""Distributed aggregations over customer feature vectors (points), each returning a fixed-size summary."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from offerlens.segmentation import blocks

# Partial sums of up to this many values (32 MB) are collected directly to the driver; beyond that, a shuffle merges them.
_DIRECT_FETCH_VALUES = 4_000_000


def find_nearest_centre(point: Column | str, centres: np.ndarray) -> Column:
    """Return the index of the centre nearest to the point. Ties go to the lowest index."""
    sq_distances = transform(
        _array_literal(centres),
        lambda centre, i: struct(_squared_distance(point, centre), i.alias("at")),
    )
    return array_min(sq_distances)["at"]


def distance_to_centre(
    point: Column | str, centre_index: Column | str, centres: np.ndarray
) -> Column:
    """Return the Euclidean distance from the point to the centre at `centre_index`."""
    return sqrt(_squared_distance(point, get(_array_literal(centres), centre_index)))


def _array_literal(values: np.ndarray) -> Column:
    return from_json(
        lit(json.dumps(values.tolist())),
        "array<" * values.ndim + "double" + ">" * values.ndim,
    )


def _squared_distance(point: Column | str, centre: Column) -> Column:
    return aggregate(
        zip_with(point, centre, lambda a, b: a - b),
        lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )


def sum_over(
    rows: DataFrame,
    summarize: Callable[..., np.ndarray],
    shape: tuple[int, ...],
    partitions: int | None = None,
) -> np.ndarray:
    """Apply `summarize(*columns)` to each block of rows and sum the results, which must have the given shape."""
    partial_sums_df = rows.mapInArrow(
        blocks.make_partition_aggregator(summarize), "total array<double>"
    )
    total = np.zeros(shape).ravel()
    if partitions is not None and partitions * total.size <= _DIRECT_FETCH_VALUES:
        total += (
            partial_sums_df.toArrow()["total"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, total.size)
            .sum(axis=0)
        )
    else:
        indices, values = (
            partial_sums_df.select(posexplode("total"))
            .groupBy("pos")
            .sum("col")
            .toArrow()
            .columns
        )
        total[indices.to_numpy()] = values.to_numpy()
    return total.reshape(shape)


@dataclass(frozen=True)
class Cells:
    """Summary statistics for sets of points (cells): size, mean and mean squared distance to that mean."""

    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> "Cells":
        """Build one cell from each row returned by `blocks.moments`."""
        sizes = moments[:, 0]
        averages = moments / np.maximum(sizes, 1)[:, None]
        means = averages[:, 2:]
        return cls(
            sizes,
            means,
            np.maximum(averages[:, 1] - blocks.squared_norms(means), 0) * (sizes > 1),
        )


@dataclass(frozen=True)
class Points:
    """A cached DataFrame of (person, point, group) for iterative algorithms.

    `person` must be unique, and `group` must be a contiguous index from 0 to `groups` - 1.
    """

    rows: DataFrame
    dimensions: int
    groups: int
    partitions: int

    @classmethod
    @contextmanager
    def cached(cls, points_df: DataFrame) -> Iterator["Points"]:
        """Persist the points for the duration of a `with` block. Without a `group` column, all are in group 0."""
        group = "group" if "group" in points_df.columns else lit(0).alias("group")
        rows = points_df.select("person", "point", group).persist()
        try:
            bounds_df = rows.selectExpr(
                "size(point) AS width",
                "group + 1 AS groups",
                "spark_partition_id() + 1 AS parts",
            )
            yield cls(
                rows, *(value or 0 for value in bounds_df.groupBy().max().first())
            )
        finally:
            rows.unpersist()

    def sum(
        self,
        summarize: Callable[..., np.ndarray],
        shape: tuple[int, ...],
        *columns: str,
    ) -> np.ndarray:
        """Sum `summarize(points, *columns)` over all blocks in a single pass."""
        return sum_over(
            self.rows.select("point", *columns), summarize, shape, self.partitions
        )

    def moments(
        self, summarize: Callable[..., np.ndarray], size: int, *columns: str
    ) -> np.ndarray:
        """Aggregate moments in a single pass. `summarize` must return `size` rows in the `blocks.moments` format."""
        return self.sum(summarize, (size, self.dimensions + 2), *columns)

    def under(self, centre_sets: Sequence[np.ndarray]) -> "Points":
        """Return a view of the same cache with one row per point and centre set, grouped by nearest centre."""
        offsets = np.cumsum([0, *map(len, centre_sets[:-1])])
        rows = self.rows.withColumn(
            "group",
            explode(blocks.find_nearest_centre_per_set("point", centre_sets, offsets)),
        )
        return Points(
            rows, self.dimensions, sum(map(len, centre_sets)), self.partitions
        )

    @cached_property
    def group_cells(self) -> Cells:
        """Summary statistics with one cell per group."""
        return Cells.from_moments(
            self.moments(partial(blocks.moments, self.groups), self.groups, "group")
        )

    def condense(
        self, cells_per_group: int | np.ndarray, seed: int
    ) -> tuple[Cells, np.ndarray]:
        """Summarize each group as about `cells_per_group` cells, and return the cells and their group indices.

        Each point is assigned to the nearest landmark in its group. Exact duplicates of a landmark, such as
        inactive members with no demographic data, form a separate cell. If a group has at most half as
        many points as cells, every point is a landmark and the summary is lossless.
        """
        landmarks = self._landmarks(np.broadcast_to(cells_per_group, self.groups), seed)
        cell_groups = np.repeat(
            np.arange(self.groups),
            [2 * len(group_landmarks) for group_landmarks in landmarks],
        )
        moments = self.moments(
            partial(blocks.landmark_moments, landmarks), len(cell_groups), "group"
        )
        neighbours = moments[0::2]
        exact_matches = moments[1::2]
        is_singleton = exact_matches[:, 0] == 1
        neighbours[is_singleton] += exact_matches[is_singleton]
        exact_matches[is_singleton] = 0
        non_empty = moments[:, 0] > 0
        return Cells.from_moments(moments[non_empty]), cell_groups[non_empty]

    def _landmarks(self, sample_sizes: np.ndarray, seed: int) -> list[np.ndarray]:
        """Sample about `sample_sizes` points per group, using a hash so the sample is the same on any Spark cluster.

        The sampling probability is half uniform and half proportional to squared distance from the group mean,
        so outliers get their own cells (Bachem, Lucic and Krause, "Lightweight Coresets", 2018).
        """
        group_stats = self.group_cells
        size, variance, sample_size = (
            get(_array_literal(values), "group")
            for values in (group_stats.sizes, group_stats.variances, sample_sizes)
        )
        relative_sq_distance = try_divide(
            distance_to_centre("point", "group", group_stats.means) ** 2, variance
        )
        probability = (
            sample_size * (1 + coalesce(relative_sq_distance, lit(1))) / (2 * size)
        )
        uniform_hash = xxhash64("person", lit(seed)) / 2.0**64 + 0.5
        sample = (
            self.rows.select(
                "group", "point", (uniform_hash / probability).alias("priority")
            )
            .filter("priority <= 1")
            .orderBy("priority")
            .limit(2 * int(sample_sizes.sum()))
            .toArrow()
        )
        groups = sample["group"].to_numpy()
        points = np.stack(sample["point"].to_numpy())
        return [
            np.unique(points[groups == group], axis=0) for group in range(self.groups)
        ]
