"""Survival model: logistic regression on passenger features, scored on held-out passengers.

Features come from the outcome analysis (class, sex, age, family counts, fare, port, title,
family size, cabin flag).  Categories are indexed and one-hot encoded, missing fares take the
training median, and Spark ML fits the model with distributed gradient steps; scoring is a
plain projection of each test row.  Held-out passengers are those whose id is divisible by five.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import outcome

CATEGORICAL = ["sex", "embarked", "title"]
NUMERIC = ["pclass", "age", "sib_sp", "parch", "fare", "family_size", "has_cabin"]
HOLDOUT_MODULUS = 5
# Titles come from free text: all but the usual ones count as one, so that the model's size is fixed.
USUAL_TITLES = ["Mr", "Mrs", "Miss", "Master"]


def survival_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL],
                            handleInvalid="keep")
    imputer = Imputer(inputCols=["fare_d", "age_d"], outputCols=["fare_f", "age_f"], strategy="median")
    assembler = VectorAssembler(
        inputCols=["pclass_d", "age_f", "sib_sp_d", "parch_d", "fare_f", "family_size_d", "has_cabin_d",
                   *[f"{c}_vec" for c in CATEGORICAL]],
        outputCol="features",
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, imputer, assembler, model])


def _prepare(features: DataFrame) -> DataFrame:
    return features.select(
        "passenger_id", F.col("survived").cast("double").alias("label"),
        "sex", "embarked", F.when(F.col("title").isin(USUAL_TITLES), F.col("title")).when(F.col("title").isNotNull(), "Rare").alias("title"),
        *[F.col(c).cast("double").alias(f"{c}_d") for c in NUMERIC],
    )


def survival_predictions_from(features: DataFrame) -> DataFrame:
    """(passenger_id, p_survived, predicted) for every held-out passenger."""
    data = _prepare(features)
    holdout = F.col("passenger_id") % HOLDOUT_MODULUS == 0
    fitted = survival_pipeline().fit(data.where(~holdout))
    scored = fitted.transform(data.where(holdout).drop("label"))
    p = vector_to_array("probability")[1]
    return scored.select(
        "passenger_id", p.alias("p_survived"), F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("predicted")
    )


def passenger_survival_model(spark: SparkSession, base: str) -> DataFrame:
    return survival_predictions_from(outcome.enriched(spark, base))
