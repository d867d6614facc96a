"""Loads of source files in the form in which they arrive: CSV text.

A file has a header line, which is skipped, and its columns are taken by position.
Fields may be quoted, with quotes inside doubled, and then hold commas and line
breaks; lines end in LF or CRLF. A value that doesn't fit its column's type, or a line
with another number of fields, fails the load, so that no damaged table replaces a
good one.

Spark can share out a file among tasks only if no record runs over several lines.
Such a record has a line with an odd number of quotes, so one pass over the lines
tells which way a table must be read. Where they do occur, one task reads each file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from transitlab.sources.loaders import typed
from transitlab.sources.writers import replace_table

#: Columns of every source file, in file order.
CSV_COLUMNS = {
    "agency": "agency_id string, agency_name string, agency_url string, agency_timezone string, "
              "agency_lang string, agency_phone string, agency_fare_url string",
    "calendar": "service_id string, monday int, tuesday int, wednesday int, thursday int, friday int, "
                "saturday int, sunday int, start_date int, end_date int",
    "calendar_dates": "service_id string, date int, exception_type int",
    "routes": "route_id string, agency_id string, route_short_name string, route_long_name string, "
              "route_desc string, route_type string, route_url string, route_color string, "
              "route_text_color string",
    "shapes": "shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence int, "
              "shape_dist_traveled string",
    "stop_times": "trip_id string, arrival_time string, departure_time string, stop_id string, "
                  "stop_sequence int, stop_headsign string, pickup_type int, drop_off_type int, timepoint int",
    "stops": "stop_id string, stop_code string, stop_name string, stop_desc string, stop_lat double, "
             "stop_lon double, zone_id string, stop_url string, location_type string, "
             "parent_station string, stop_timezone string, wheelchair_boarding string",
    "trips": "route_id string, service_id string, trip_id string, trip_headsign string, "
             "trip_short_name string, direction_id int, block_id string, shape_id string, "
             "wheelchair_accessible string, bikes_allowed string",
    "census_oa": "date int, geography string, geography_code string, total int, household int, communal int, "
                 "travel_total_16_plus_employed int, travel_remote int, travel_metro int, travel_train int, "
                 "travel_bus int, travel_taxi int, travel_motorbike int, travel_car int, "
                 "travel_car_passenger int, travel_bike int, travel_foot int, travel_other int",
    "oa_lookup": "pcd7 string, pcd8 string, pcds string, dointr string, doterm string, usertype int, "
                 "oa21cd string, lsoa21cd string, msoa21cd string, ladcd string, lsoa21nm string, "
                 "msoa21nm string, ladnm string, ladnmw string",
    "postcode_estimates": "postcode string, total int, males int, females int, households int",
}
#: Files that a delivery may lack.
OPTIONAL = frozenset({"agency", "calendar_dates", "routes"})


def records_span_lines(spark: SparkSession, path: str) -> bool:
    """Whether any record of the CSV text at ``path`` runs over several lines."""
    quotes = F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path, lineSep="\n").where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The CSV file or folder of files at ``path`` with the given columns and types.
    Empty fields are NULL; text keeps every character.

    Only LF ends a line for the reader, since it would change CRLF inside quotes. The
    CR before it therefore arrives in the last column and is taken off there.
    """
    schema = StructType.fromDDL(columns)
    *others, last = schema.fields
    rows = (spark.read.schema(StructType([*others, StructField(last.name, StringType())]))
            .options(header=True, quote='"', escape='"', mode="FAILFAST", enforceSchema=True,
                     lineSep="\n", multiLine=records_span_lines(spark, path),
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
            .csv(path))
    text = F.regexp_replace(f"`{last.name}`", r"\r\z", "")
    text = F.when(text != "", text)
    value = text.try_cast(last.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"malformed value of {last.name}: "), text)).cast(last.dataType)
    return rows.withColumn(last.name, F.when(text.isNull() | value.isNotNull(), value).otherwise(wrong))


def import_csv_tables(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Load ``<source_dir>/<table>.csv`` for every source table into
    ``<target_dir>/<table>``, replacing earlier copies.

    Text that is empty or only white space becomes NULL. Tables in ``OPTIONAL`` are
    loaded if their files are there; any other that is missing is an error. Returns
    (table_name, column_name, row_count, filled_count), counted in the tables written.
    """
    reports = []
    for name, columns in CSV_COLUMNS.items():
        try:
            rows = read_csv_table(spark, f"{source_dir.rstrip('/')}/{name}.csv", columns)
        except AnalysisException as error:
            if name in OPTIONAL and error.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        reports.append(filled_counts(name, replace_table(typed(rows), f"{target_dir}/{name}")))
    return reduce(DataFrame.unionByName, reports)


def filled_counts(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: its rows and its values that aren't NULL."""
    counted = table.agg(F.count("*").alias("row_count"), F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.count(F.col(f"`{c}`")).alias("filled_count"))
        for c in table.columns)).alias("columns"))
    return counted.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns")).select(
        "table_name", "column_name", "row_count", "filled_count")
