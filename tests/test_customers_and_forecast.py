"""The customer master against SQL, and the revenue forecast on known and made-up courses."""

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakebatch.plans import customers, forecast
from lakebatch.tables import read_table
from tests.compare import data_dir


def test_sign_ups_of_one_person_are_joined(spark):
    # made-up customers
    rows = [(3, " Ann@x.org "), (2, "ann@X.org "), (9, ""), (8, "  "), (5, "bob@x.org")]
    got = customers.person_ids(spark.createDataFrame(rows, "customer_id long, customer_email string"))
    assert sorted(map(tuple, got.collect())) == [(2, 2), (3, 2), (5, 5), (8, 8), (9, 9)]


def _errors(spark, revenue, folder):
    """Total error over the held-out days of the forecast, and of the mean of the days before."""
    out = forecast.forecast_revenue(revenue, folder).groupBy("day").agg(F.sum("actual").alias("a"), F.sum("forecast").alias("f")).where("a is not null")
    days = revenue.groupBy("day").agg(F.sum("revenue").alias("r"))
    first = out.agg(F.min("day")).first()[0]
    mean = days.where(F.col("day") < first).agg(F.avg("r")).first()[0]
    return tuple(out.agg(F.sum(F.abs(F.col("a") - F.col("f"))), F.sum(F.abs(F.col("a") - mean))).first())


def test_forecast_beats_the_mean_on_held_out_days(spark, tmp):
    root = data_dir("sf0.1")
    revenue = forecast.daily_department_revenue(*[read_table(spark, root, t) for t in ("retail_orders", "order_items", "products", "categories")])
    of_model, of_mean = _errors(spark, revenue, tmp)
    assert of_model < 0.9 * of_mean
    assert PipelineModel.load(os.path.join(tmp, "current")).stages


def test_forecast_follows_a_known_course(spark, tmp):
    # made-up revenue: 10 a day and 30 on Sundays, in two departments of different size
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(84)]
    rows = [(d, day, size * (30.0 if day.weekday() == 6 else 10.0)) for d, size in ((1, 1), (2, 50)) for day in days] + [(3, days[0], 0.0)]
    got = forecast.forecast_revenue(spark.createDataFrame(rows, "department_id long, day date, revenue double"), tmp).collect()
    assert len(got) == 3 * 28 and {r.day for r in got} == {days[-1] + dt.timedelta(days=i) for i in range(-13, 15)}
    for r in got:
        expected = {1: 1, 2: 50, 3: 0}[r.department_id] * (30 if r.day.weekday() == 6 else 10)
        assert r.forecast == pytest.approx(expected, rel=0.1, abs=0.01)
        assert r.department_id == 3 or (r.actual is None) == (r.day > days[-1])


def test_forecast_without_orders(spark, tmp):
    assert forecast.forecast_revenue(spark.createDataFrame([], "department_id long, day date, revenue double"), tmp).count() == 0
