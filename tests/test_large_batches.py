"""Test that batches with many customers are partitioned according to history size without changing the results."""

import pyarrow.parquet as pq
import pytest

from offerlens import Campaign
from offerlens.operators import skew
from offerlens.operators.incremental import OfferStore
from offerlens.sources import tables
from offerlens.streaming.drift import SegmentDrift
from tests.compare import assert_same_table, run_reference_sql


@pytest.fixture
def campaign(spark, small_folder, monkeypatch):
    """Load the small campaign with lowered task size and broadcast thresholds so that it is treated as large."""
    monkeypatch.setattr(tables, "TASK_ROWS", 300)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 10)
    return Campaign.load(spark, small_folder)


def largest_file_share(folder, pattern: str) -> float:
    row_counts = [
        pq.read_metadata(path).num_rows for path in folder.glob(f"{pattern}/*.parquet")
    ]
    return max(row_counts) / sum(row_counts)


def test_drift_job_partitions_features_for_large_batches(
    campaign, small_folder, tmp_path, monkeypatch
):
    job = SegmentDrift(campaign.portfolio, campaign.profiles, str(tmp_path))
    monkeypatch.setattr(job, "_adjust_segments", lambda batch: None)
    for batch_id in range(2):
        job._take_in(campaign.events.filter(f"pmod(time, 2) = {batch_id}"), batch_id)
    assert largest_file_share(tmp_path, "features/batch-00000001-*") < 0.25
    assert_same_table(
        job._features.read(), run_reference_sql("customer_features", small_folder)
    )


def test_offer_store_partitions_instances_for_large_batches(
    spark, campaign, small_folder, tmp_path
):
    store = OfferStore(spark, str(tmp_path))
    for batch_id in range(2):
        store.record_batch(
            campaign.events.filter(f"pmod(time, 2) = {batch_id}"), batch_id
        )
        store.refresh()
        assert largest_file_share(tmp_path, f"instances/batch-{batch_id:08d}-*") < 0.5
    assert_same_table(
        store.read(campaign.portfolio),
        run_reference_sql("attribute_offers", small_folder),
    )
