"""Impute missing values in the revenue signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from curbscore.config import DEFAULT_MODEL, DemandModel
from curbscore.learning.linear import predict_power_law
from curbscore.model.demand import SCORE_COLUMNS
from curbscore.plans.market.all_cities import score_market
from curbscore.sources.inputs import Source


def impute_score(scores_df: DataFrame, score_col: str) -> DataFrame:
    """Predict ``score_col`` for each city from its other five scores and impute missing values.

    Predictions are out-of-fold, so the error on cities with a known score is a valid estimate of
    the error on the imputed ones.
    """
    feature_cols = [name for name in SCORE_COLUMNS if name != score_col]
    prediction = predict_power_law(scores_df, feature_cols, score_col, fold_key="city")
    return scores_df.select(
        "city",
        (col(score_col) > 0).alias("known"),
        score_col,
        prediction.alias("predicted_score"),
    ).withColumn(
        "filled_score",
        when(col("known"), col(score_col)).otherwise(col("predicted_score")),
    )


def revenue_imputation(
    spark: SparkSession, source: Source, model: DemandModel = DEFAULT_MODEL
) -> DataFrame:
    """Predict each city's revenue share so that cities without revenue data need not score 0."""
    return impute_score(score_market(spark, source, model), "revenue_score")
