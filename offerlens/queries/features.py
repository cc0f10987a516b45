"""Feature engineering queries that turn imputed customers into vectors for clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from offerlens.plans.campaign import Campaign
from offerlens.segmentation import scaling
from offerlens.segmentation.encoding import Encoder, unpivot_features
from offerlens.segmentation.model import FeatureSpace


def _fit_feature_space(
    spark: SparkSession, folder: str, **choices
) -> tuple[DataFrame, FeatureSpace]:
    customers_df = Campaign.load(spark, folder).imputed_customers()
    return customers_df, FeatureSpace.fit(customers_df, **choices)


def _get_scaled_features(spark: SparkSession, folder: str, scaler: str) -> DataFrame:
    customers_df, feature_space = _fit_feature_space(
        spark, folder, scaler=scaler, reduce=False
    )
    return unpivot_features(
        feature_space.encode(customers_df),
        feature_space.scaler.scaled(),
        feature_space.names,
        "person",
    )


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return numeric features and one-hot encoded gender and year, with one row per customer and feature."""
    customers_df = Campaign.load(spark, folder).imputed_customers()
    encoder = Encoder.fit(customers_df)
    return unpivot_features(customers_df, encoder.vector(), encoder.names, "person")


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded features with one column per feature, for export to other modelling tools."""
    customers_df = Campaign.load(spark, folder).imputed_customers()
    return Encoder.fit(customers_df).matrix(customers_df)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the encoded features to mean 0 and population standard deviation 1."""
    return _get_scaled_features(spark, folder, "standard")


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the encoded features to the range [0, 1]."""
    return _get_scaled_features(spark, folder, "minmax")


def scaling_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feature's scaling statistics and check for mean 0 and standard deviation 1 after scaling."""
    customers_df, feature_space = _fit_feature_space(spark, folder, reduce=False)
    return scaling.scaling_check(
        feature_space.encode(customers_df), feature_space.names, feature_space.scaler
    )


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each principal component's explained variance and whether it is retained."""
    _, feature_space = _fit_feature_space(spark, folder)
    return feature_space.components.variance_table(spark)


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature loadings of each retained principal component."""
    _, feature_space = _fit_feature_space(spark, folder)
    return feature_space.components.loadings_table(spark, feature_space.names)


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's score on each retained principal component."""
    customers_df, feature_space = _fit_feature_space(spark, folder)
    scores_df = feature_space.place(customers_df).select(
        "person", posexplode("point").alias("place", "score")
    )
    return scores_df.selectExpr("person", "place + 1 AS component", "score")
