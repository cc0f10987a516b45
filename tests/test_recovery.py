"""Test that results are unchanged after executors lose all shuffle output and cached blocks."""

import pytest

from offerlens.queries.catalogue import QUERIES
from offerlens.segmentation import points
from tests.compare import assert_same_table


def simulate_executor_loss(spark):
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    block_manager = spark_env.blockManager()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(
        block_manager.blockManagerId().executorId()
    )
    for rdd_id in jsc.getPersistentRDDs().keySet():
        block_manager.master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    ["attribute_offers", "offer_window_spend", "segment_box_stats", "pca_project"],
)
def test_result_is_recomputed_after_executor_loss(spark, odd_folder, name):
    result_df = QUERIES[name](spark, odd_folder)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result_df, expected)


def test_segments_are_unchanged_by_executor_loss_before_every_pass(
    spark, small_folder, monkeypatch
):
    expected_df = QUERIES["segment_customers"](spark, small_folder)
    original_sum_over = points.sum_over
    losses = []

    def sum_over_after_executor_loss(*args):
        losses.append(simulate_executor_loss(spark))
        return original_sum_over(*args)

    monkeypatch.setattr(points, "sum_over", sum_over_after_executor_loss)
    assert_same_table(QUERIES["segment_customers"](spark, small_folder), expected_df)
    assert len(losses) >= 3
