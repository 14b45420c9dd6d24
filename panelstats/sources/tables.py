"""Readers for the input tables, with their schemas declared up front.

Each table is a Parquet dataset named ``<table>.parquet`` inside a data folder.
Declaring the schema avoids a footer scan on open and pins the types the
analyses rely on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATE_DAILY = "state_daily"
COUNTY_DAILY = "county_daily"
COUNTY_POPULATION = "county_population"
POPULATION_PAYLOADS = "population_payloads"

# The four input tables of the project, in the order reports list them.
INPUT_TABLES = (COUNTY_DAILY, STATE_DAILY, COUNTY_POPULATION, POPULATION_PAYLOADS)

SCHEMAS: dict[str, T.StructType] = {
    STATE_DAILY: T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("state_name", T.StringType()),
            T.StructField("state_fips_code", T.StringType()),
            T.StructField("confirmed_cases", T.LongType()),
            T.StructField("deaths", T.LongType()),
        ]
    ),
    COUNTY_DAILY: T.StructType(
        [
            T.StructField("date", T.DateType()),
            T.StructField("county", T.StringType()),
            T.StructField("state_name", T.StringType()),
            T.StructField("geo_id", T.LongType()),
            T.StructField("confirmed_cases", T.LongType()),
            T.StructField("deaths", T.LongType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    COUNTY_POPULATION: T.StructType(
        [
            T.StructField("geo_id", T.LongType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("population", T.LongType()),
            T.StructField("published_at", T.TimestampType()),
        ]
    ),
    POPULATION_PAYLOADS: T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("url", T.StringType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("payload", T.StringType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open one input table by name with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stored_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Size of one input table's files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(path).getLength()


def state_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATE_DAILY)


def county_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTY_DAILY)


def county_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COUNTY_POPULATION)


def population_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POPULATION_PAYLOADS)
