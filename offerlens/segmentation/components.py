"""Principal component analysis (PCA) from a single-pass covariance matrix, sized by the feature count only."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from offerlens.segmentation import blocks
from offerlens.segmentation.points import sum_over
from offerlens.segmentation.scaling import Scaler
from offerlens.sources.tables import create_small_table

# Components are retained while their cumulative explained variance ratio is at most this value.
EXPLAINED_VARIANCE_THRESHOLD = 0.805

# Variance ratios and differences between loadings below this value are treated as floating-point noise.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Components:
    """A fitted PCA model: all explained variance ratios, the retained components, and the mean (`origin`)."""

    ratios: Sequence[float]
    directions: Sequence[Sequence[float]]
    origin: Sequence[float]

    @classmethod
    def fit(
        cls, encoded_df: DataFrame, feature_names: Sequence[str], scaler: Scaler
    ) -> "Components":
        """Fit PCA on the scaled `features` column, retaining at least one component."""
        num_features = len(feature_names)
        origin = scaler.scaled_mean
        scaled_df = encoded_df.select(scaler.scaled().alias("scaled"))
        scatter_matrix = sum_over(
            scaled_df, partial(blocks.scatter, origin), (num_features, num_features)
        )
        non_constant = np.flatnonzero(scaler.unit)
        eigenvalues, eigenvectors = np.linalg.eigh(
            scatter_matrix[np.ix_(non_constant, non_constant)]
        )
        ratios = np.zeros(num_features)
        directions = np.zeros((num_features, num_features))
        ratios[: len(non_constant)] = eigenvalues[::-1] / eigenvalues.sum()
        ratios[ratios < _EPSILON] = 0
        directions[: len(non_constant), non_constant] = eigenvectors.T[::-1]
        num_components = max(
            1, np.count_nonzero(ratios.cumsum() <= EXPLAINED_VARIANCE_THRESHOLD)
        )
        return cls(
            ratios.tolist(),
            [
                _normalize_sign(row, feature_names).tolist()
                for row in directions[:num_components]
            ],
            origin.tolist(),
        )

    def project(self, scaled_features: Column) -> Column:
        """Project a scaled feature array onto the retained components."""
        return blocks.project_vector(
            scaled_features, np.array(self.origin), np.array(self.directions)
        )

    def restore(self, scores: np.ndarray) -> np.ndarray:
        """Reconstruct approximate scaled features from their scores on the retained components."""
        return scores @ np.array(self.directions) + self.origin

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return each component's explained and cumulative variance ratios, and whether it is retained."""
        numbered_ratios = enumerate(
            zip(self.ratios, np.cumsum(self.ratios), strict=True), start=1
        )
        rows = [
            (component, ratio, cumulative, component <= len(self.directions))
            for component, (ratio, cumulative) in numbered_ratios
        ]
        schema = {
            "component": "int",
            "explained_ratio": "double",
            "cumulative_ratio": "double",
            "kept": "boolean",
        }
        return create_small_table(spark, rows, schema)

    def loadings_table(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return the loading of every feature on each retained component."""
        rows = [
            (component, feature, weight)
            for component, direction in enumerate(self.directions, start=1)
            for feature, weight in zip(feature_names, direction, strict=True)
        ]
        return create_small_table(
            spark, rows, {"component": "int", "feature": "string", "weight": "double"}
        )


def _normalize_sign(direction: np.ndarray, feature_names: Sequence[str]) -> np.ndarray:
    """Make the sign deterministic: the loading with the largest magnitude is positive, with ties broken by name."""
    magnitudes = np.abs(direction)
    max_index = min(
        np.flatnonzero(magnitudes >= magnitudes.max() - _EPSILON),
        key=lambda i: feature_names[i],
    )
    return 0 - direction if direction[max_index] < 0 else direction
