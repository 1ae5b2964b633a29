"""Values and keys that a strict reading would refuse; made up for the test."""

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import json_value
from strata.plans.economy import population_trend_forecast


def test_an_enormous_population_still_has_a_trend(spark):
    rows = [("CZ", y, 10.0 + y - 2000) for y in (2001, 2002, 2003)] + [("XX", y, 1e23 * (y - 2000)) for y in (2001, 2002, 2003)]
    found = {r.country_code: r.forecast_population for r in population_trend_forecast(spark.createDataFrame(rows, "country_code string, year int, population double")).collect()}
    assert found == {"CZ": pytest.approx(14.0), "XX": pytest.approx(4e23)}


def test_repeated_json_keys_in_any_session(spark):
    key = "spark.sql.variant.allowDuplicateKeys"
    spark.conf.set(key, "false")
    rows = spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"a": 1} x',)], "body string")
    assert [r.a for r in rows.select(F.try_variant_get(json_value("body"), "$.a", "int").alias("a")).collect()] == [2, None]
    assert spark.conf.get(key) == "true"
