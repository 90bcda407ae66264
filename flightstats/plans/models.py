"""Learned models of punctuality with Spark ML.

Both models use only categorical calendar and network features (carrier,
origin, destination, month, weekday, departure hour).  Since every row of
one feature combination has the same features, training rows are first
aggregated per combination and fitted with the count as instance weight:
the fitted model equals the one fitted on individual flights, at a
fraction of the cost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightstats.functions import clock_hour, is_valid_airport
from flightstats.operators.filters import within
from flightstats.operators.persist import materialize
from flightstats.plans.inputs import clean_extract

TEXT_FEATURES = ("carrier", "origin", "dest")


def _calendar(flights: DataFrame) -> DataFrame:
    return flights.withColumn("year", F.year("flight_date")).withColumn(
        "month", F.month("flight_date")
    ).withColumn("weekday", (F.weekday("flight_date") + 1).cast("int"))


def _features(numeric: list[str]) -> list:
    indexers = StringIndexer(
        inputCols=list(TEXT_FEATURES), outputCols=[f"{c}_idx" for c in TEXT_FEATURES], handleInvalid="keep"
    )
    coded = [f"{c}_idx" for c in TEXT_FEATURES] + [f"{c}_code" for c in numeric]
    encoder = OneHotEncoder(inputCols=coded, outputCols=[f"{c}_vec" for c in coded], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in coded], outputCol="features")
    return [indexers, encoder, assembler]


def _with_codes(df: DataFrame, numeric: list[str]) -> DataFrame:
    for c in numeric:
        df = df.withColumn(f"{c}_code", (F.col(c) - 1).cast("double"))
    return df


def _labelled(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Per feature combination: one row for the on-time and one for the late flights, weighted."""
    pos = groups.where(F.col("pos") > 0).select(*keys, F.lit(1.0).alias("label"), F.col("pos").cast("double").alias("w"))
    neg = groups.where(F.col("n") > F.col("pos")).select(
        *keys, F.lit(0.0).alias("label"), (F.col("n") - F.col("pos")).cast("double").alias("w")
    )
    return pos.unionByName(neg)


def _auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability_score", labelCol="label", weightCol="w", metricName="areaUnderROC"
    )
    return evaluator.evaluate(scored)


def on_time_arrival_classifier(spark: SparkSession, source: str, last_training_year: int = 2006,
                               tolerance: float = 1) -> DataFrame:
    """Chance that a flight arrives within one minute, scored for flights after the training years.

    A weighted logistic regression on one-hot features and the carrier's
    on-time share alone are both learnt from the training years but the last
    and compared on that last year.  The better of the two is then learnt anew
    from all training years and scores the test flights.  Output:
    one row per test (carrier, origin, dest, month, weekday) with its test
    flights, on-time flights and probability.
    """
    keys = ["carrier", "origin", "dest", "month", "weekday"]
    flights = _calendar(clean_extract(spark, source, columns=["carrier", "origin", "dest", "flight_date", "arr_delay"])).where(
        F.col("carrier").isNotNull() & F.col("flight_date").isNotNull()
        & is_valid_airport("origin") & is_valid_airport("dest") & F.col("arr_delay").isNotNull()
    )
    segment = (
        F.when(F.col("year") < last_training_year, "fit")
        .when(F.col("year") == last_training_year, "check")
        .otherwise("test")
    )
    # One scan: flights and on-time flights per segment and feature combination.
    groups = materialize(_with_codes(
        flights.groupBy(segment.alias("segment"), *keys).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(within("arr_delay", tolerance)).alias("pos")
        ), ["month", "weekday"]))
    coded = keys + ["month_code", "weekday_code"]
    fitting, training = F.col("segment") == "fit", F.col("segment") != "test"
    check_rows = _labelled(groups.where(F.col("segment") == "check"), coded)

    def by_model(rows: Column) -> Callable[[DataFrame], DataFrame]:
        learnt = materialize(_labelled(groups.where(rows), coded))
        model = Pipeline(stages=[*_features(["month", "weekday"]),
                                 LogisticRegression(weightCol="w", regParam=0.001, maxIter=100)]).fit(learnt)
        learnt.unpersist()
        return lambda df: model.transform(df).withColumn("probability_score", vector_to_array("probability")[1])

    def by_share(rows: Column) -> Callable[[DataFrame], DataFrame]:
        shares = groups.where(rows).groupBy("carrier").agg((F.sum("pos") / F.sum("n")).alias("share"))
        return lambda df: df.join(shares, "carrier", "left").withColumn("probability_score", F.coalesce("share", F.lit(0.0)))

    better = by_model if _auc(by_model(fitting)(check_rows)) >= _auc(by_share(fitting)(check_rows)) else by_share

    test = groups.where(F.col("segment") == "test").select(
        *coded, F.col("n").alias("test_flights"), F.col("pos").alias("on_time_flights")
    )
    return better(training)(test).select(
        "carrier", "origin", "dest", F.col("month").cast("int"), F.col("weekday").cast("int"),
        "test_flights", "on_time_flights", F.col("probability_score").alias("probability"),
    )


def arrival_delay_regression(spark: SparkSession, source: str, last_training_year: int = 2006) -> DataFrame:
    """Predicted arrival delay (minutes) per carrier, route, month, weekday and departure hour.

    A least-squares model on one-hot features is fitted on the flights of
    the training years: flights are grouped by feature combination first, and
    the fit weighs each group's mean delay by its flights.  Output: one row
    per combination seen after the training years, with its flights, actual
    mean delay and the prediction.
    """
    keys = ["carrier", "origin", "dest", "month", "weekday", "hour"]
    numeric = ["month", "weekday", "hour"]
    flights = _calendar(clean_extract(
        spark, source, columns=["carrier", "origin", "dest", "flight_date", "dep_time", "arr_delay"]
    )).withColumn("hour", clock_hour("dep_time") + 1).where(
        F.col("carrier").isNotNull() & F.col("flight_date").isNotNull() & F.col("hour").isNotNull()
        & is_valid_airport("origin") & is_valid_airport("dest") & F.col("arr_delay").isNotNull()
    )
    # One scan: a row per combination and period, kept for the fit and the scoring.
    groups = flights.groupBy(*keys, (F.col("year") <= last_training_year).alias("training")).agg(
        F.count(F.lit(1)).alias("test_flights"), F.avg("arr_delay").alias("mean_arr_delay"))
    rows = materialize(_with_codes(groups.withColumn("weight", F.col("test_flights").cast("double")), numeric))
    pipeline = Pipeline(stages=[*_features(numeric),
                                LinearRegression(featuresCol="features", labelCol="mean_arr_delay", weightCol="weight",
                                                 regParam=0.01, elasticNetParam=0.0, solver="l-bfgs")])
    model = pipeline.fit(rows.where("training"))
    scored = model.transform(rows.where("not training"))
    return scored.select(
        "carrier", "origin", "dest", F.col("month").cast("int"), F.col("weekday").cast("int"),
        (F.col("hour") - 1).cast("int").alias("hour"), "test_flights", "mean_arr_delay",
        F.col("prediction").alias("predicted_arr_delay"),
    )
