"""The segmentation model: transform customer rows into points in feature space and assign them to segments."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from offerlens.operators.missing import Imputer
from offerlens.segmentation.components import Components
from offerlens.segmentation.encoding import Encoder
from offerlens.segmentation.kmeans import (
    MAX_ITERATIONS,
    RESTARTS,
    Clustering,
    fit_kmeans,
    run_lloyd,
)
from offerlens.segmentation.points import (
    Points,
    distance_to_centre,
    find_nearest_centre,
)
from offerlens.segmentation.quality import compute_fit_silhouettes, index_segments
from offerlens.segmentation.scaling import Scaler

MODEL_FILE = "segment_model.json"


@dataclass(frozen=True)
class FeatureSpace:
    """A fitted feature pipeline: encoding, scaling and optional PCA."""

    encoder: Encoder
    scaler: Scaler
    components: Components | None

    @classmethod
    def fit(
        cls, customers: DataFrame, scaler: str = "standard", reduce: bool = True
    ) -> "FeatureSpace":
        """Fit the pipeline on all numeric and string columns except `person`, in up to three passes."""
        encoder = Encoder.fit(customers)
        encoded_df = customers.select(encoder.vector().alias("features"))
        fitted_scaler = Scaler.fit(encoded_df, len(encoder.names), scaler)
        return cls(
            encoder,
            fitted_scaler,
            (
                Components.fit(encoded_df, encoder.names, fitted_scaler)
                if reduce
                else None
            ),
        )

    @property
    def names(self) -> list[str]:
        """The names of the encoded features."""
        return self.encoder.names

    @property
    def dimensions(self) -> int:
        """The dimensionality of the transformed points."""
        return len(self.components.directions) if self.components else len(self.names)

    def encode(self, customers: DataFrame) -> DataFrame:
        """Add the unscaled `features` array column."""
        return customers.withColumn("features", self.encoder.vector())

    def place(self, customers: DataFrame) -> DataFrame:
        """Add the transformed feature vector as `point`, using only the fitted parameters."""
        scaled_features = self.scaler.scaled()
        point = (
            self.components.project(scaled_features)
            if self.components
            else scaled_features
        )
        return self.encode(customers).withColumn("point", point).drop("features")

    def restore(self, points: np.ndarray) -> np.ndarray:
        """Inverse-transform points to features in their original units."""
        return self.scaler.restore(
            self.components.restore(points) if self.components else points
        )


@dataclass(frozen=True)
class SegmentModel:
    """A fitted model that assigns customers to segments without refitting."""

    space: FeatureSpace
    centres: Sequence[Sequence[float]]
    numbers: Sequence[int]
    imputer: Imputer = field(default_factory=Imputer)

    def assign(self, customers: DataFrame) -> DataFrame:
        """Impute missing values with the model's imputer, then add `point`, `segments` and `distance`."""
        centres = np.array(self.centres)
        return _assign_segments(
            self.space.place(self.imputer.fill(customers)),
            centres,
            self.numbers,
            centres,
        )

    def centroids(self) -> np.ndarray:
        """Return the centres in original units, one row per segment."""
        return self.space.restore(np.array(self.centres))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to `model_dir` as a single JSON document, overwriting any existing model."""
        json_df = spark.range(1, numPartitions=1).select(
            lit(json.dumps(asdict(self))).alias("value")
        )
        json_df.write.mode("overwrite").text(f"{model_dir}/{MODEL_FILE}")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        """Load a saved model from `model_dir`."""
        model_data = json.loads(
            spark.read.text(f"{model_dir}/{MODEL_FILE}").first().value
        )
        space_data = model_data["space"]
        components = (
            Components(**space_data["components"]) if space_data["components"] else None
        )
        space = FeatureSpace(
            Encoder(**space_data["encoder"]), Scaler(**space_data["scaler"]), components
        )
        return cls(
            space,
            model_data["centres"],
            model_data["numbers"],
            Imputer(**model_data["imputer"]),
        )


@dataclass(frozen=True)
class Segmentation:
    """A fitted model, its inertia, and the input customers with `point`, `segments` and `distance` added.

    The mean `silhouette` score is None if it was not requested, or if there is only one segment.
    """

    model: SegmentModel
    inertia: float
    assigned: DataFrame
    silhouette: float | None = None

    @classmethod
    def of(
        cls,
        points_df: DataFrame,
        space: FeatureSpace,
        fit: Clustering,
        silhouette: float | None,
    ) -> "Segmentation":
        """Build a segmentation from a clustering of `points_df`."""
        segment_ids = list(range(len(fit.centres)))
        model = SegmentModel(space, fit.centres.tolist(), segment_ids)
        return cls(
            model,
            fit.inertia,
            _assign_segments(points_df, fit.centres, segment_ids, fit.centres),
            silhouette,
        )

    @property
    def customers(self) -> DataFrame:
        """The input customers with only the `segments` column added."""
        return self.assigned.drop("point", "distance")


def fit_segments(
    customers: DataFrame,
    space: FeatureSpace,
    num_segments: int,
    seed: int = 0,
    restarts: int = RESTARTS,
    scored: bool = False,
) -> Segmentation:
    """Cluster the customers into `num_segments` k-means segments, numbered from 0 by descending size.

    If `scored` is true, also compute the silhouette score while the points are still cached.
    """
    points_df = space.place(customers)
    with Points.cached(points_df.select("person", "point")) as points:
        (best_fit,) = fit_kmeans(points, [num_segments], seed, restarts)
        return Segmentation.of(
            points_df,
            space,
            best_fit,
            compute_fit_silhouettes(points, [best_fit])[0] if scored else None,
        )


def refine_segments(
    customers: DataFrame,
    space: FeatureSpace,
    segment_column: str,
    max_iterations: int = MAX_ITERATIONS,
) -> Segmentation:
    """Warm-start k-means from the segments in `segment_column` and iterate until no assignment changes.

    The result is deterministic and segment IDs are preserved, so segments stay comparable between runs.
    """
    points_df = space.place(customers)
    indexed_df, segment_ids = index_segments(points_df, segment_column)
    if not segment_ids:
        raise ValueError("There are no customers to segment")
    with Points.cached(indexed_df) as points:
        (final_fit,) = run_lloyd(
            points, [points.group_cells.means], steps=max_iterations
        )
    model = SegmentModel(space, final_fit.means.tolist(), segment_ids)
    return Segmentation(
        model,
        final_fit.inertia,
        _assign_segments(points_df, final_fit.centres, segment_ids, final_fit.means),
    )


def _assign_segments(
    points_df: DataFrame,
    centres: np.ndarray,
    segment_ids: Sequence[int],
    final_centres: np.ndarray,
) -> DataFrame:
    """Add the segment ID of the nearest of `centres`, and the distance to that segment's entry in `final_centres`."""
    return (
        points_df.withColumn("nearest", find_nearest_centre("point", centres))
        .withColumn("segments", get(lit(list(segment_ids)), "nearest"))
        .withColumn("distance", distance_to_centre("point", "nearest", final_centres))
        .drop("nearest")
    )
