"""Table sinks: replace a table at a path, CSV copies with a header row.

An overwrite first removes the earlier copy. A job that dies part-way leaves no
readable table; a rerun gives the same table as one clean run.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlab.session import new_work_path


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None
                  ) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing the whole earlier copy, and
    return the written table read back (lineage cut at the write).

    Rows are gathered by ``partition_by`` before the write, so that a value gets
    few files. Folders are named by columns of their own, ``<name>_folder``, with
    the value after a ``v``. The files keep the real columns, so that an empty text
    is not taken for NULL, nor ``01`` for a number.
    """
    rows = df.hint("rebalance", *partition_by) if partition_by else df
    folders = {f"{c}_folder": F.concat(F.lit("v"), F.col(c).cast("string")) for c in partition_by or []}
    rows = rows.withColumns(folders) if folders else rows
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if folders:
        writer = writer.partitionBy(*folders)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def staged(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` written to a new folder of the shared working folder and read back,
    for a job that reads it more than once. The folder is deleted at the end, also
    after an error."""
    spark = df.sparkSession
    path = new_work_path(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_csv_copy(df: DataFrame, path: str) -> None:
    """CSV copy with a header row; nested columns are written as JSON text."""
    from pyspark.sql.types import ArrayType, MapType, StructType

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)
