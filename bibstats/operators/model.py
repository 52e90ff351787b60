"""A team-size model: predict a publication's team size from its kind, venue and year.

Kind, venue and year are hashed into a fixed number of features, so no list of venues is
collected. The regression uses the Huber loss: a few teams of hundreds would otherwise pull
every prediction up. It is trained on years before a cut-off and evaluated on the years from
the cut-off on, against a baseline that predicts the mean team size of the publication's
kind. The model has the smaller absolute error; the mean stays slightly better in squared
error, which a few very large teams decide.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibstats.functions import venue_col, year_col

DEFAULT_CUTOFF = 2020


def model_rows(pubs: DataFrame) -> DataFrame:
    """pub_type, venue ("(no venue)" when absent), year (int, four-digit years only) and n_authors."""
    y = year_col()
    return pubs.select(
        "pub_type",
        F.coalesce(venue_col(), F.lit("(no venue)")).alias("venue"),
        F.when(y.rlike(r"^[0-9]{4}\z"), y.cast("int")).alias("year"),
        "n_authors",
    ).where(F.col("year").isNotNull())


def team_size_pipeline() -> Pipeline:
    """Feature hashing and robust regression of ``n_authors``."""
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=["pub_type", "venue", "decades"], outputCol="features", numFeatures=1 << 14),
            LinearRegression(labelCol="n_authors", loss="huber", regParam=0.3, maxIter=60),
        ]
    )


def evaluate_team_size_model(pubs: DataFrame, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """Per test year (and 'all'): n_test, mae_model, mae_baseline, rmse_model, rmse_baseline.

    Training uses years before ``cutoff``; testing the years from it on.
    """
    rows = model_rows(pubs).withColumn("decades", (F.col("year") - cutoff) / 10)
    train = rows.where(F.col("year") < cutoff)
    test = rows.where(F.col("year") >= cutoff)
    model = team_size_pipeline().fit(train)
    baseline = train.groupBy("pub_type").agg(F.avg("n_authors").alias("baseline"))
    overall = train.agg(F.avg("n_authors").alias("overall"))
    scored = (
        model.transform(test)
        .join(F.broadcast(baseline), "pub_type", "left")
        .crossJoin(F.broadcast(overall))
        .select(
            F.col("year").cast("string").alias("year"),
            F.col("n_authors").cast("double").alias("y"),
            F.col("prediction").alias("p_model"),
            F.coalesce("baseline", "overall").alias("p_base"),
        )
    )
    metrics = [
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(F.col("p_model") - F.col("y"))).alias("mae_model"),
        F.avg(F.abs(F.col("p_base") - F.col("y"))).alias("mae_baseline"),
        F.sqrt(F.avg(F.pow(F.col("p_model") - F.col("y"), 2))).alias("rmse_model"),
        F.sqrt(F.avg(F.pow(F.col("p_base") - F.col("y"), 2))).alias("rmse_baseline"),
    ]
    by_year = scored.groupBy("year").agg(*metrics)
    total = scored.agg(*metrics).select(F.lit("all").alias("year"), "*")
    return by_year.unionByName(total)
