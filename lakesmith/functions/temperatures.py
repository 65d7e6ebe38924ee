"""Temperature conversion, kept as a function in a database so that every query shares one rule."""

from __future__ import annotations

from pyspark.sql import SparkSession

TO_CELSIUS = "CASE scale WHEN 'Celsius' THEN double(temp) WHEN 'Fahrenheit' THEN (temp - 32) * 5 / 9 END"


def create_to_celsius(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Store ``to_celsius(temp, scale)`` in ``database`` and return its qualified name.

    Any scale other than ``Celsius`` and ``Fahrenheit`` gives null.  A missing database is created, at
    ``location`` if given.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    name = f"{database}.to_celsius"
    spark.sql(f"CREATE OR REPLACE FUNCTION {name}(temp BIGINT, scale STRING) RETURNS DOUBLE RETURN {TO_CELSIUS}")
    return name
