"""Read text export files (CSV ratings, JSON-lines profiles) as numbered lines.

``read_lines`` turns any set of text files into rows of ``(file_name,
line_no, line)``, the layout the parsers in ``ratingkit.sources.raw_lines``
take, with exact 1-based line numbers. A large file is still read in
parallel splits: Spark's text reader gives each split the lines that start
in it, in file order. Per file and split the lines are counted (one
aggregation, a row per split), a running sum over the splits of a file
(a window over at most file size / split size rows) gives each split's
first line number, and each line adds its position within the split. No
file is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingkit.session import materialize, run_folder


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text files at ``paths``.

    ``file_name`` is the last component of the file's path. Line ends
    (``\\n``, ``\\r\\n``) are not part of ``line``. The numbered lines are
    written once to the session's shared work folder, so the positions
    (which depend on how the files were split) are fixed for every later
    step and every retried task.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        F.input_file_name().alias("_path"),
        F.input_file_block_start().alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    placed = materialize(raw, f"{run_folder(spark, 'read_lines')}/lines")
    splits = placed.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_split", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.join(offsets, ["_path", "_split"])
    return numbered.select(
        F.url_decode(F.regexp_extract("_path", r"([^/]+)$", 1)).alias("file_name"),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line")
