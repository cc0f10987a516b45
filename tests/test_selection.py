"""Tests that vectorized nearest-centroid assignment for all values of k matches row-by-row assignment."""

from itertools import product

import numpy as np

from offerlens.plans.selection import choose_segmentation
from offerlens.segmentation import blocks
from offerlens.segmentation.points import find_nearest_centre
from offerlens.sources import delimited
from tests.compare import to_sorted_rows
from tests.test_scale import get_query_plan

GRID = np.array(list(product(range(5), repeat=2)), float)
TIED_CENTRES = [
    np.array(centres, float)
    for centres in ([[1, 1]], [[3, 1], [1, 3]], [[0, 2], [4, 2], [0, 2], [2, 0]])
]


def test_assignment_for_all_k_avoids_higher_order_functions(spark, golden, tmp_path):
    delimited.save_customers(golden.customers, str(tmp_path))
    result = choose_segmentation(
        spark, str(tmp_path), str(tmp_path), ["age", "total_amount"], counts=[2, 3]
    )
    assert "lambdafunction" not in get_query_plan(result)
    saved = spark.read.parquet(str(tmp_path / "segmented_customers"))
    assert to_sorted_rows(
        result.filter("chosen").select("person", "segments")
    ) == to_sorted_rows(saved.select("person", "segments"))


def test_vectorized_and_row_wise_assignment_break_ties_identically(spark):
    df = spark.createDataFrame(
        [(point,) for point in (GRID / 10).tolist()], "point array<double>"
    )
    centre_sets = [centres / 10 for centres in TIED_CENTRES]
    assignments = df.select(
        blocks.find_nearest_centre_per_set("point", centre_sets),
        *(find_nearest_centre("point", centres) for centres in centre_sets)
    )
    assert all(
        vectorized == row_wise for vectorized, *row_wise in assignments.collect()
    )


def test_nearest_moments_counts_tied_point_only_for_first_centroid():
    for points in (GRID, np.random.default_rng(0).normal(2, 1, (200, 2))):
        expected = [
            blocks.moments(
                len(centres), points, blocks.find_nearest_centres(points, centres)
            )
            for centres in TIED_CENTRES
        ]
        np.testing.assert_allclose(
            blocks.nearest_moments(TIED_CENTRES, points), np.vstack(expected)
        )
