"""Boundary layers: which table holds the features and which label is kept."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layer:
    name: str  # short name used in report file names
    table: str  # input table with the features
    label: str  # attribute kept as the area, also the report column name


LGA = Layer("lga", "lga_boundaries", "lga_name")
POSTCODE = Layer("postcode", "postcode_boundaries", "poa_code")
LAYERS = {layer.name: layer for layer in (LGA, POSTCODE)}


def features(boundaries: DataFrame, layer: Layer) -> DataFrame:
    """One row per feature: feature_id, area (the kept label as text), rings."""
    return boundaries.select("feature_id", F.col(layer.label).alias("area"), "rings")
