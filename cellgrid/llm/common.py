"""Helpers the text operators share: stored intermediates, words, row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgrid.session import new_workspace

# The six ASCII white-space characters, 0x20 and 0x09-0x0D. A word is a run of anything else.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage with files every executor can read, so a lost executor
    costs a re-read instead of a recomputation, and later steps read only the
    columns they need.
    """
    spark = df.sparkSession
    path = new_workspace(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES[1:], " " * (len(SPACES) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def unused(df: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def numbered(df: DataFrame, group: list[str], order: list[str], name: str, parts: int = 64) -> DataFrame:
    """Adds gapless numbers from 0 to the rows of each group.

    A group is dealt over ``parts`` tasks by a hash of the ``order`` columns;
    each task numbers its own rows on top of the row counts of the parts
    before it. So a group of any size is numbered without meeting in one
    task. ``df`` is read twice and should be a stored table.
    """
    keys = [*group, "_number_part"]
    rows = df.withColumn("_number_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(*group).orderBy("_number_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*keys).agg(F.count("*").alias("_number_rows"))
              .withColumn("_number_start", F.coalesce(F.sum("_number_rows").over(before), F.lit(0)))
              .select(*[F.col(k).alias(f"_number_key{i}") for i, k in enumerate(keys)], "_number_start"))
    within = Window.partitionBy(*keys).orderBy(*order)
    same = [F.col(k).eqNullSafe(F.col(f"_number_key{i}")) for i, k in enumerate(keys)]
    return (rows.withColumn("_number_row", F.row_number().over(within))
            .join(starts, same)
            .withColumn(name, (F.col("_number_start") + F.col("_number_row") - 1).cast("long"))
            .drop("_number_part", "_number_row", "_number_start", *[f"_number_key{i}" for i in range(len(keys))]))
