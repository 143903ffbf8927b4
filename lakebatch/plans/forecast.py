"""Forecasting department revenue from its weekly course and trend."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakebatch.functions.money import cents
from lakebatch.functions.time import date_as_written


def daily_department_revenue(orders: DataFrame, items: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """(``department_id``, ``day``, ``revenue``) from the first to the last order day, 0 on days without sales.

    A department is included if any of its items was ever ordered. Orders without a date count for no day.
    """
    sold = items.groupBy("order_item_order_id", "order_item_product_id").agg(F.sum("order_item_subtotal").alias("revenue"))
    departments = products.join(categories, products.product_category_id == categories.category_id).select(
        F.col("product_id").alias("order_item_product_id"), F.col("category_department_id").alias("department_id")
    )
    placed = orders.select(F.col("order_id").alias("order_item_order_id"), date_as_written("order_date").alias("day"))
    revenue = placed.join(sold, "order_item_order_id").join(departments, "order_item_product_id").groupBy("department_id", "day").agg(
        F.sum("revenue").alias("revenue")
    ).checkpoint()
    span = placed.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = revenue.select("department_id").distinct().join(F.broadcast(span)).select("department_id", F.explode(F.sequence("first", "last")).alias("day"))
    return days.join(revenue, ["department_id", "day"], "left").select("department_id", "day", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def _with_calendar(days: DataFrame) -> DataFrame:
    """The model's inputs: day of the week, and years since a fixed day."""
    return days.withColumn("weekday", F.weekday("day").cast("double")).withColumn("years", F.datediff("day", F.lit("2000-01-01")) / 365.25)


def fit_revenue_model(history: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Learn how a day's revenue relates to the mean of its department; also return these means.

    All departments share one weekly course and trend, so that small ones borrow it from the others.
    """
    means = history.groupBy("department_id").agg(F.avg("revenue").alias("mean"))
    shares = _with_calendar(history.join(means, "department_id").where("mean > 0").withColumn("share", F.col("revenue") / F.col("mean")))
    stages = [
        OneHotEncoder(inputCols=["weekday"], outputCols=["weekdays"], dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=["weekdays", "years"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="share", weightCol="mean", regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages).fit(shares), means


def forecast_revenue(revenue: DataFrame, model_dir: str, held_out: int = 14, ahead: int = 14) -> DataFrame:
    """Forecast each department's revenue for the last ``held_out`` known days and the next ``ahead`` days.

    ``revenue`` is the result of :func:`daily_department_revenue`. The held-out days are forecast by a model
    that was trained on the days before them, later days by one trained on all. Both are saved below
    ``model_dir``. Forecasts are not negative; a department without earlier sales is forecast 0.

    Returns (``department_id``, ``day``, ``actual`` or null after the last known day, ``forecast``).
    """
    spark, revenue = revenue.sparkSession, revenue.checkpoint()
    last = revenue.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "department_id bigint, day date, actual double, forecast double")
    cut = last - dt.timedelta(days=held_out)
    parts = []
    for name, known, first, end in (
        ("held-out", revenue.where(F.col("day") <= cut), cut, last), ("current", revenue, last, last + dt.timedelta(days=ahead)),
    ):
        days = F.explode(F.sequence(F.lit(first + dt.timedelta(days=1)), F.lit(end))).alias("day")
        wanted = _with_calendar(revenue.select("department_id").distinct().select("department_id", days))
        if known.where("revenue > 0").isEmpty():
            parts.append(wanted.select("department_id", "day", F.lit(0.0).alias("forecast")))
            continue
        model, means = fit_revenue_model(known)
        model.write().overwrite().save(f"{model_dir}/{name}")
        forecast = F.greatest(F.coalesce(F.col("prediction") * F.col("mean"), F.lit(0.0)), F.lit(0.0))
        parts.append(model.transform(wanted).join(means, "department_id", "left").select("department_id", "day", forecast.alias("forecast")))
    actual = revenue.select("department_id", "day", cents("revenue").alias("actual"))
    return parts[0].unionByName(parts[1]).join(actual, ["department_id", "day"], "left").select("department_id", "day", "actual", "forecast")
