"""Lines of text files with the file and line number they stand on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.tables import materialize


def _decoded_name() -> Column:
    """The file's own name; Spark reports it percent-encoded, where a plus sign is itself."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, line) for the text files in ``folder``, gzipped or plain.

    A file goes by its own name, or, where files lie in folders called
    ``file_name=<name>`` as a partitioned write leaves them, by that name.
    """
    if "file_name" in spark.read.text(folder).columns:
        # Naming the type keeps Spark from reading a name such as 007 as a number.
        return spark.read.schema("value string, file_name string").text(folder).withColumnRenamed("value", "line")
    return spark.read.text(folder).select(_decoded_name().alias("file_name"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """(file_name, line_number, line), lines numbered from 1 in each file.

    Large files are read in several splits, so a line is placed by its split's
    offset and its position there; only one row per split is gathered to work
    out the numbers. The lines are stored in ``work_dir`` first, because their
    positions hold for one reading only.
    """
    lines = read_text_lines(spark, folder)
    split = {"_path": F.col("_metadata.file_path"), "_offset": F.col("_metadata.file_block_start")}
    stored = materialize(lines.withColumns({**split, "_id": F.monotonically_increasing_id()}), work_dir, "file_lines")
    splits = stored.groupBy("file_name", *split).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1
    numbered = stored.join(splits.select("file_name", *split, shift.alias("_shift")), ["file_name", *split])
    return numbered.select("file_name", (F.col("_id") + F.col("_shift")).alias("line_number"), "line")
