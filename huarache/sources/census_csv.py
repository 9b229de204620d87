"""Census sheets delivered as CSV files whose headers differ.

A sheet is ``<age label>,<men>,<women>`` per line under one header line.
With header ``Edad,Hombres,Mujeres`` (any case or spacing) labels are ages
0-100; with header ``0,Hombres,Mujeres`` they run 1-101 and mean age label
minus one.  All files are read in one scan, as text columns bound by
position; the header line of each file is recognised because its second
field is text rather than a count, and it decides that file's age offset.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from huarache.plans.census import age_offset

_RAW = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(3)])


def read_census_csv(
    spark: SparkSession,
    paths: Sequence[str],
    years: Mapping[str, int] | None = None,
    year_pattern: str = r"(\d{4})",
    year_from: str = "name",
    recursive: bool = False,
) -> DataFrame:
    """Long census rows ``(year, age, sex, population, source)`` from CSV sheets.

    ``source`` is the file's path.  Its year comes from ``years`` (keyed by
    file name) or else from the first match of ``year_pattern`` in the file
    name (``year_from='name'``, as in ``TAM2010.csv``) or in the whole path
    (``year_from='path'``, as in ``.../year=2010/...``).  With ``recursive``
    every file below the given folders is read.  Missing counts give no row.
    """
    reader = spark.read.schema(_RAW).option("header", False)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    rows = reader.csv(list(paths)).select(
        "*", F.col("_metadata.file_path").alias("source"), F.col("_metadata.file_name").alias("_name")
    )
    # The header's second field is text ("Hombres"); a data row's is a count or empty.
    is_header = F.col("c1").isNotNull() & F.col("c1").try_cast("long").isNull()
    headers = rows.filter(is_header).select("source", age_offset(F.concat_ws(",", "c0", "c1", "c2")).alias("_offset"))
    data = rows.filter(~is_header).join((headers), "source")
    if years:
        year_map = spark.createDataFrame(list(years.items()), "_name string, year int")
        data = data.join((year_map), "_name")
    else:
        where = "_name" if year_from == "name" else "source"
        data = data.withColumn("year", F.regexp_extract(where, year_pattern, 1).try_cast("int"))
    long = data.select(
        "year",
        "source",
        (F.col("c0").try_cast("int") - F.col("_offset")).alias("age"),
        F.stack(F.lit(2), F.lit("M"), F.col("c1").try_cast("long"), F.lit("F"), F.col("c2").try_cast("long")).alias(
            "sex", "population"
        ),
    )
    return long.filter(F.col("population").isNotNull() & F.col("age").isNotNull()).select(
        "year", F.col("age").cast("int"), "sex", "population", "source"
    )
