"""Input tables of a network, read lazily from one folder of Parquet files.

Every table is read with ``spark.read.parquet``, so projections and filters
written downstream reach the scan (column pruning and pushed filters) and
nothing is materialised until a job runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

NETWORK_TABLES = (
    "calendar", "trips", "stop_times", "stops", "shapes", "oa_lookup",
    "postcode_points", "postcode_estimates", "census_oa", "pois",
    "density_cells", "proposal_points",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class NetworkTables:
    """Lazy accessors for the tables of one network folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def calendar(self) -> DataFrame:
        return self.table("calendar")

    @cached_property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @cached_property
    def stop_times(self) -> DataFrame:
        return self.table("stop_times")

    @cached_property
    def stops(self) -> DataFrame:
        return self.table("stops")

    @cached_property
    def shapes(self) -> DataFrame:
        return self.table("shapes")

    @cached_property
    def oa_lookup(self) -> DataFrame:
        return self.table("oa_lookup")

    @cached_property
    def postcode_points(self) -> DataFrame:
        return self.table("postcode_points")

    @cached_property
    def postcode_estimates(self) -> DataFrame:
        return self.table("postcode_estimates")

    @cached_property
    def census_oa(self) -> DataFrame:
        return self.table("census_oa")

    @cached_property
    def pois(self) -> DataFrame:
        return self.table("pois")

    @cached_property
    def density_cells(self) -> DataFrame:
        return self.table("density_cells")

    @cached_property
    def proposal_points(self) -> DataFrame:
        return self.table("proposal_points")
