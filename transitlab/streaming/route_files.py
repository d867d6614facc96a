"""Take in the files of drawn routes as planners upload them.

Each upload carries a file's whole CSV text. Files that can't be used are set aside
with the reason. Of the good ones each file's newest version counts: the latest upload
time, then the highest upload id. The stream's state holds it for every file, so an
upload that arrives late can't displace a newer one.

A micro-batch writes the versions that are newest after it to one folder, and of each
file the points in its latest batch count. A batch that is repeated after a failure
replaces its folder. So neither the order of arrival nor restarts change the result, and
the number of folders follows that of the batches, not that of the files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlab.operators.proposals import ROUTE_FILE_PATTERN
from transitlab.session import state_on_disk

SHAPE_HEADER = "shape_id,shape_pt_sequence,shape_pt_lat,shape_pt_lon"
STOPS_HEADER = "stop_id,shape_id,stop_sequence,stop_lat,stop_lon"
POINT_COLUMNS = ("upload_id bigint, route_id string, file_kind string, shape_id string, sequence int, "
                 "stop_id string, lat double, lon double")


def judged_uploads(uploads: DataFrame) -> DataFrame:
    """Route file uploads with route_id, file_kind, the data lines' fields as ``fields``
    and the ``reason`` for rejecting the file, NULL for a good one. Other files are
    left out.

    Lines end in LF or CRLF, and empty ones don't count. Every comma separates fields.
    """
    shape = F.col("file_kind") == "shape"
    named = uploads.where(F.col("file_name").rlike(ROUTE_FILE_PATTERN)).select(
        "*", F.regexp_extract("file_name", ROUTE_FILE_PATTERN, 1).alias("route_id"),
        F.regexp_extract("file_name", ROUTE_FILE_PATTERN, 2).alias("file_kind"))
    lines = F.filter(F.transform(F.split("content", "\n"), lambda x: F.regexp_replace(x, r"\r\z", "")),
                     lambda x: x != "")
    split = named.withColumn("lines", lines).withColumn("fields", F.transform(
        F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(0))), lambda x: F.split(x, ",")))

    # sequence, latitude and longitude are the last three fields of either file
    at = lambda x, back: F.try_element_at(x, F.lit(-back))
    within = lambda x, most: x.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z") & (F.abs(x.try_cast("double")) <= most)
    whole = lambda x: x.rlike(r"\A-?[0-9]+\z") & x.try_cast("int").isNotNull()
    width = F.when(shape, 4).otherwise(5)
    reason = (F.when(F.col("content").isNull(), "no content")
              .when(~F.get("lines", F.lit(0)).eqNullSafe(F.when(shape, SHAPE_HEADER).otherwise(STOPS_HEADER)),
                    "another first line")
              .when(F.exists("fields", lambda x: F.size(x) != width), "wrong number of fields")
              .when(F.exists("fields", lambda x: ~whole(at(x, 3))), "sequence is no whole number")
              .when(F.exists("fields", lambda x: ~(within(at(x, 2), 90) & within(at(x, 1), 180))),
                    "coordinate is no number or out of range")
              .when(F.size("fields") < F.when(shape, 2).otherwise(1), "too few points"))
    return split.select("upload_id", "file_name", "uploaded_at", "route_id", "file_kind", "fields",
                        reason.alias("reason"))


def newest_versions(good: DataFrame) -> DataFrame:
    """The newest of each file's uploads."""
    version = F.struct("upload_id", "route_id", "file_kind", "fields")
    return good.groupBy("file_name").agg(
        F.max_by(version, F.struct("uploaded_at", "upload_id")).alias("newest")).select("file_name", "newest.*")


def file_points(versions: DataFrame) -> DataFrame:
    """One row per data line, as text and numbers."""
    stops = F.col("file_kind") == "stops"
    field = lambda i: F.get("line", F.when(stops, i).otherwise(i - 1))
    return versions.withColumn("line", F.explode("fields")).select(
        "file_name", "upload_id", "route_id", "file_kind", field(1).alias("shape_id"),
        field(2).cast("int").alias("sequence"), F.when(stops, F.get("line", F.lit(0))).alias("stop_id"),
        field(3).cast("double").alias("lat"), field(4).cast("double").alias("lon"))


def ingest_route_uploads(uploads: DataFrame, state_dir: str) -> None:
    """Process all that the stream ``uploads`` (upload_id, file_name, uploaded_at,
    content) has and that earlier runs with the same ``state_dir`` have not.

    Below ``state_dir`` are the current points, the rejected uploads with their
    reasons, and the progress of both streams.
    """
    judged = judged_uploads(uploads)

    def replace(batch: DataFrame, number: int) -> None:
        (file_points(batch).hint("rebalance").withColumn("batch", F.lit(number))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{state_dir}/points"))

    with state_on_disk(uploads.sparkSession):
        points = (newest_versions(judged.where("reason IS NULL")).writeStream.outputMode("update")
                  .foreachBatch(replace).trigger(availableNow=True)
                  .option("checkpointLocation", f"{state_dir}/points-progress").start())
        rejected = (judged.where("reason IS NOT NULL").drop("fields").writeStream.format("parquet")
                    .trigger(availableNow=True).option("path", f"{state_dir}/rejected")
                    .option("checkpointLocation", f"{state_dir}/rejected-progress").start())
    for query in (points, rejected):
        query.awaitTermination()


def current_points(spark: SparkSession, state_dir: str) -> DataFrame:
    """The points and stops of every file's newest good version."""
    try:
        points = spark.read.schema(f"file_name string, {POINT_COLUMNS}, batch bigint").parquet(f"{state_dir}/points")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], POINT_COLUMNS)
    latest = points.groupBy("file_name").agg(F.max("batch").alias("batch"))
    return _columns(points.join(latest, ["file_name", "batch"]))


def _columns(points: DataFrame) -> DataFrame:
    return points.select(*(c.split()[0] for c in POINT_COLUMNS.split(",")))


def rejected_uploads(spark: SparkSession, state_dir: str) -> DataFrame:
    """Uploads that were set aside: (upload_id, file_name, uploaded_at, route_id,
    file_kind, reason)."""
    return spark.read.parquet(f"{state_dir}/rejected")
