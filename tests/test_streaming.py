"""Tests that streaming jobs match the batch result despite out-of-order events, restarts and a lost commit."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from offerlens import Campaign
from offerlens.sources.tables import stream_input
from offerlens.streaming.activity import OfferActivity
from offerlens.streaming.attribution import OfferAttribution
from offerlens.streaming.drift import SegmentDrift
from offerlens.streaming.ingest import EventIngest
from offerlens.streaming.totals import CustomerTotals
from tests import campaigns, plain_numpy
from tests.compare import assert_same_table, to_sorted_rows, run_reference_sql

JOBS = {
    "stream_event_ingest": lambda campaign, folder: EventIngest(
        campaign.portfolio.sparkSession, folder
    ),
    "stream_offer_activity": lambda campaign, folder: OfferActivity(
        campaign.portfolio, folder
    ),
    "attribute_offers": lambda campaign, folder: OfferAttribution(
        campaign.portfolio, folder
    ),
    "stream_customer_totals": lambda campaign, folder: CustomerTotals(
        campaign.profiles, folder
    ),
}


def write_input_file(folder, name, table):
    input_dir = folder / f"{name}.parquet"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table, input_dir / f"part-{len(list(input_dir.iterdir()))}.parquet")


def simulate_lost_commit(job_folder, batch_id):
    """Simulate a crash after the batch's output is written but before it is committed to the checkpoint."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (job_folder / "progress" / "commits" / name).unlink()


@pytest.mark.parametrize("statement", JOBS)
def test_final_streaming_result_matches_batch_result(
    spark, odd_folder, tmp_path, statement
):
    name = "transcript_lines" if statement == "stream_event_ingest" else "transcript"
    campaign = Campaign.load(spark, odd_folder)
    table = pq.read_table(f"{odd_folder}/{name}.parquet")
    first, second, third = np.array_split(
        np.random.default_rng(1).permutation(table.num_rows), 3
    )

    def run_job():
        job = JOBS[statement](campaign, str(tmp_path / "job"))
        return job.catch_up(stream_input(spark, str(tmp_path), name, files_per_batch=1))

    write_input_file(tmp_path, name, table.take(first))
    write_input_file(tmp_path, name, table.take(second))
    run_job()
    simulate_lost_commit(tmp_path / "job", 1)
    write_input_file(tmp_path, name, table.take(third))
    assert_same_table(run_job(), run_reference_sql(statement, odd_folder))


def test_ingest_separates_valid_events_from_quarantined_lines(
    spark, odd_folder, tmp_path
):
    job = EventIngest(spark, str(tmp_path))
    job.catch_up(stream_input(spark, odd_folder, "transcript_lines"))
    assert job.events().columns == [
        "person",
        "event",
        "time",
        "id",
        "amount",
        "rewarded",
        "line_id",
    ]
    assert (
        job.events().count()
        == run_reference_sql("load_transcript_lines", odd_folder).num_rows
    )
    rejected = run_reference_sql("rejected_lines", odd_folder)
    assert_same_table(
        job.quarantine(), rejected.filter(pc.field("feed") == "transcript")
    )


def test_redelivered_lines_are_deduplicated_across_restarts(spark, tmp_path):
    purchase = (
        '{"person": "p", "event": "transaction", "time": 7, "value": {"amount": 2.5}}'
    )
    for delivery in [
        [(1, "b"), (1, "a"), (5, "b"), (None, "b")],
        [(1, "c"), (3, "c"), (None, "c")],
        [(5, "d")],
    ]:
        table = campaigns.make_arrow_table(
            "transcript_lines",
            [(*line_metadata, purchase) for line_metadata in delivery],
        )
        write_input_file(tmp_path, "transcript_lines", table)
        job = EventIngest(spark, str(tmp_path / "job"))
        file_stats = job.catch_up(
            stream_input(spark, str(tmp_path), "transcript_lines")
        )
    assert to_sorted_rows(file_stats.select("file_name", "lines", "amount")) == [
        ("a", 1, 2.5),
        ("b", 2, 5),
        ("c", 2, 5),
    ]


def test_drift_assigns_inactive_new_members_and_imputes_consistently(
    spark, golden, tmp_path
):
    for profiles, events in [
        (
            golden.profiles.where("person NOT IN ('p5', 'p7', 'p8')"),
            campaigns.GOLDEN_CAMPAIGN["transcript"],
        ),
        (golden.profiles, campaigns.events("p1", "T 1.00 500")),
    ]:
        write_input_file(
            tmp_path, "transcript", campaigns.make_arrow_table("transcript", events)
        )
        job = SegmentDrift(golden.portfolio, profiles, str(tmp_path / "job"))
        job.start(stream_input(spark, str(tmp_path), "transcript")).awaitTermination()
        assert to_sorted_rows(job.memberships().select("person")) == to_sorted_rows(
            profiles.select("person")
        )

    centres = spark.read.parquet(str(tmp_path / "job/centres/batch-00000001-*")).join(
        job.memberships(), "segments"
    )
    totals = dict(centres.groupBy("feature").sum("mean").collect())
    assert totals["total_amount"] == pytest.approx(
        83
    ), "what newcomers bought before they joined counts"
    assert totals["age"] == pytest.approx(331 + 2 * 55.5)


def test_drift_accounts_for_every_member_and_converges_to_true_centroids(
    spark, small_folder, tmp_path
):
    campaign = Campaign.load(spark, small_folder)
    events = pq.read_table(f"{small_folder}/transcript.parquet")
    for batch_id, (first_hour, last_hour) in enumerate(
        [(0, 0), (1, 400), (401, 10_000)]
    ):
        write_input_file(
            tmp_path,
            "transcript",
            events.filter(
                (pc.field("time") >= first_hour) & (pc.field("time") <= last_hour)
            ),
        )
        job = SegmentDrift(campaign.portfolio, campaign.profiles, str(tmp_path / "job"))
        job.start(stream_input(spark, str(tmp_path), "transcript")).awaitTermination()
        if batch_id == 1:
            simulate_lost_commit(tmp_path / "job", batch_id)

    customers = run_reference_sql("customer_features", small_folder).to_pandas()
    report = job.read().toPandas().set_index(["batch", "segments"]).sort_index()
    sizes = report.customers.unstack(fill_value=0)
    assert sizes.loc[0].tolist() == [
        len(customers),
        0,
        0,
    ], "nobody has converted in the opening hour"
    assert (sizes.sum(axis=1) == len(customers)).all() and (sizes.loc[2] > 0).all()
    assert (
        sizes.diff().loc[1:] == (report.gained - report.lost).unstack().loc[1:]
    ).all(axis=None)
    assert (
        report.centre_shift.loc[0].isna().all()
        and (report.centre_shift.loc[2] > 0).all()
    )

    metric_columns = ["bogo_cvr", "discount_cvr", "total_amount"]
    means = (
        customers.merge(job.memberships().toPandas())
        .groupby("segments")[metric_columns]
        .mean()
    )
    np.testing.assert_allclose(report.loc[2, metric_columns], means)

    points = plain_numpy.principal_components(
        plain_numpy.matrix("standard_scale", small_folder)
    )[2]
    labels = job.memberships().toPandas().set_index("person").segments[points.index]
    assert (
        plain_numpy.run_lloyd(points, labels).tolist() == labels.tolist()
    ), "no further step moves anyone"
