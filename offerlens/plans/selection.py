"""Model selection job: fit several segment counts to the saved customer table and save the best segmentation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, explode, lit, map_from_arrays

from offerlens.operators.missing import Imputer
from offerlens.plans.modelling import build_feature_space, write_segment_report
from offerlens.segmentation.blocks import find_nearest_centre_per_set
from offerlens.segmentation.model import Segmentation
from offerlens.segmentation.quality import (
    SWEEP_COUNTS,
    SWEEP_SEED,
    fit_and_score_clusterings,
)
from offerlens.sources import delimited
from offerlens.sources.scratch import materialize
from offerlens.sources.tables import create_small_table, write_table

# Segment counts that are feasible for running a campaign.
CANDIDATE_SEGMENT_COUNTS = (3, 5)

_SCORES_SCHEMA = {
    "k": "int",
    "inertia": "double",
    "silhouette": "double",
    "chosen": "boolean",
}


def choose_segmentation(
    spark: SparkSession,
    input_folder: str,
    output: str,
    features: Sequence[str] | None = None,
    counts: Sequence[int] = SWEEP_COUNTS,
    candidate_counts: Sequence[int] = CANDIDATE_SEGMENT_COUNTS,
    seed: int = SWEEP_SEED,
    report: bool = False,
) -> DataFrame:
    """Return each customer's segment for every k in `counts`, with that k's scores and whether it was chosen.

    Chooses the k in `candidate_counts` with the highest silhouette, breaking ties by smallest k. Always writes
    the scores to `output`. Unless there are too few customers for every candidate, also writes the chosen
    model, the segmented customers and, if `report` is set, the segment report.
    """
    materialized_customers = materialize(delimited.load_customers(spark, input_folder))
    imputer = Imputer.fit(materialized_customers)
    customers = imputer.fill(materialized_customers)
    space = build_feature_space(customers, features=features)
    points = space.place(customers)
    fits = fit_and_score_clusterings(points, sorted(set(counts)), seed)
    eligible_counts = [
        k
        for k, (_, silhouette) in fits.items()
        if k in candidate_counts and silhouette is not None
    ]
    best_k = max(eligible_counts, key=lambda k: fits[k][1], default=None)

    score_rows = [
        (k, fit.inertia, silhouette, k == best_k)
        for k, (fit, silhouette) in fits.items()
    ]
    scores = write_table(
        create_small_table(spark, score_rows, _SCORES_SCHEMA), output, "segment_counts"
    )
    if best_k is not None:
        result = Segmentation.of(points, space, *fits[best_k])
        replace(result.model, imputer=imputer).save(spark, output)
        segmented = write_table(result.customers, output, "segmented_customers")
        if report:
            write_segment_report(result, output, segmented)

    assignments = find_nearest_centre_per_set(
        "point", [fit.centres for fit, _ in fits.values()]
    )
    segment_by_k = explode(
        map_from_arrays(lit(list(fits)).cast("array<int>"), assignments)
    ).alias("k", "segments")
    # The scores table has only one row per k, so it is safe to broadcast.
    return points.select("person", segment_by_k).join(broadcast(scores), "k")
