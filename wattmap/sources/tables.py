"""Load the input tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmap import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the seven input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def billing_lines(self) -> DataFrame:
        return self._read("billing_lines")

    @property
    def interval_readings(self) -> DataFrame:
        return self._read("interval_readings")

    @property
    def meter_status(self) -> DataFrame:
        return self._read("meter_status")

    @property
    def meter_locations(self) -> DataFrame:
        return self._read("meter_locations")

    @property
    def tariff_classes(self) -> DataFrame:
        return self._read("tariff_classes")

    @property
    def lga_boundaries(self) -> DataFrame:
        return self._read("lga_boundaries")

    @property
    def postcode_boundaries(self) -> DataFrame:
        return self._read("postcode_boundaries")
