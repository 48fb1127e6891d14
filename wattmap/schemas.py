"""Declared schemas of the input tables.

Reading with a fixed schema keeps types stable across extracts (no inference),
lets Parquet prune columns, and makes a changed upstream type fail loudly.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

VERTEX = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RINGS = ArrayType(ArrayType(VERTEX))

BILLING_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("invoice_id", LongType()),
        StructField("meter_id", StringType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("volume", DecimalType(18, 3)),
        StructField("units", StringType()),
        StructField("category_id", StringType()),
        StructField("time_block", StringType()),
        StructField("tariff_block", StringType()),
        StructField("reversal_id", LongType()),
        StructField("created_at", TimestampType()),
    ]
)

INTERVAL_READINGS = StructType(
    [
        StructField("meter_id", StringType()),
        StructField("element", StringType()),
        StructField("read_at", TimestampNTZType()),
        StructField("export_wh", LongType()),
        StructField("import_wh", LongType()),
        StructField("quality", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)

METER_STATUS = StructType(
    [
        StructField("meter_id", StringType()),
        StructField("supply_connected", StringType()),
        StructField("solar_installed", StringType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
    ]
)

METER_LOCATIONS = StructType(
    [
        StructField("meter_id", StringType()),
        StructField("substation_id", StringType()),
        StructField("lat", DoubleType()),
        StructField("lon", DoubleType()),
        StructField("effective_from", DateType()),
        StructField("expires_on", DateType()),
        StructField("current_flag", StringType()),
    ]
)

METER_INTERVALS = StructType([StructField("meter_id", StringType()), StructField("interval_minutes", LongType())])

TARIFF_CLASSES = StructType(
    [StructField("tariff", StringType()), StructField("customer_class", StringType())]
)

LGA_BOUNDARIES = StructType(
    [
        StructField("feature_id", LongType()),
        StructField("lga_code", StringType()),
        StructField("lga_name", StringType()),
        StructField("state_code", StringType()),
        StructField("state_name", StringType()),
        StructField("area_sqkm", DoubleType()),
        StructField("rings", RINGS),
    ]
)

POSTCODE_BOUNDARIES = StructType(
    [
        StructField("feature_id", LongType()),
        StructField("poa_code", StringType()),
        StructField("poa_name", StringType()),
        StructField("area_sqkm", DoubleType()),
        StructField("rings", RINGS),
    ]
)

# A boundary layer after loading: one row per feature with the kept label.
FEATURES = StructType(
    [
        StructField("feature_id", LongType()),
        StructField("area", StringType()),
        StructField("rings", RINGS),
    ]
)

TABLES = {
    "billing_lines": BILLING_LINES,
    "interval_readings": INTERVAL_READINGS,
    "meter_status": METER_STATUS,
    "meter_locations": METER_LOCATIONS,
    "meter_intervals": METER_INTERVALS,
    "tariff_classes": TARIFF_CLASSES,
    "lga_boundaries": LGA_BOUNDARIES,
    "postcode_boundaries": POSTCODE_BOUNDARIES,
}
