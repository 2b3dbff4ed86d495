"""A learned placement model: boards and level in, expected placement out.

Features are the player's level and a bag of unit tokens (short character
name with tier, plus the same name with rarity), counted per board.  A
linear regression with elastic-net regularisation is fitted with Spark ML on
games before a cutoff; the fitted pipeline is saved, so later boards are
scored by loading it instead of refitting.  Predictions are clipped to the
placement range 1-8.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autobattle.functions.units import character_name


def board_features(participants: DataFrame) -> DataFrame:
    """Add ``tokens`` (unit tokens of the board) and ``level_f`` (level as double)."""
    tokens = F.flatten(
        F.transform(
            F.coalesce(F.col("units"), F.array()),
            lambda u: F.array(
                F.concat_ws("#t", character_name(u["character_id"]), u["tier"].cast("string")),
                F.concat_ws("#r", character_name(u["character_id"]), u["rarity"].cast("string")),
            ),
        )
    )
    return participants.select(
        "*",
        F.coalesce(tokens, F.array().cast("array<string>")).alias("tokens"),
        F.col("level").cast("double").alias("level_f"),
        F.size("units").cast("double").alias("n_units_f"),
    )


def fit_placement_model(train: DataFrame, path: str) -> PipelineModel:
    """Fit on ``train`` (participants with placement) and save the pipeline to ``path``."""
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="tokens", outputCol="units_vec", minDF=1.0),
            Imputer(inputCols=["level_f"], outputCols=["level_or_mean"]),
            VectorAssembler(inputCols=["level_or_mean", "n_units_f", "units_vec"], outputCol="features"),
            LinearRegression(
                featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0, maxIter=50
            ),
        ]
    )
    data = board_features(train).where(F.col("level").isNotNull()).withColumn(
        "label", F.col("placement").cast("double")
    )
    model = pipeline.fit(data)
    model.write().overwrite().save(path)
    return model


def score_boards(participants: DataFrame, path: str) -> DataFrame:
    """Score participants with the saved model; prediction clipped to 1-8.

    A participant without a level is scored at the training data's mean level.
    """
    model = PipelineModel.load(path)
    scored = model.transform(board_features(participants))
    return scored.select(
        "*", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(8.0)).alias("clipped")
    )
