"""Stored tables: run-partitioned Parquet that SQL can query.

Layout: one folder per run (``run_uuid=...``), optionally subdivided (for
example by date). Within a run, rows are hash-spread by time block over
tasks and sorted by time inside each file, so a time-range read skips row
groups by their min/max statistics and a run lookup reads only that run's
folder. Timestamps are written as INT64 microseconds, which unlike INT96
carry usable statistics.

Two write modes:

* ``append`` adds rows and never touches existing files, so writing the same
  rows twice stores them twice;
* ``replace_partitions`` rewrites exactly the partitions present in the new
  rows (dynamic partition overwrite) and leaves every other run untouched,
  so re-running a job on the same input is idempotent.

``compact`` gathers what many appends have scattered into one file per run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgrid.session import settings

# Rows of one run are spread over tasks by blocks of this many microseconds.
FILE_SPAN_US = 3_600_000_000
FILE_BYTES = 128 << 20  # a compacted run has more than one file only beyond this size


def content_name(df: DataFrame) -> str:
    """A name for the rows of ``df``: equal for equal rows in any order, repeats counted."""
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    n, total = df.agg(F.count(F.lit(1)), digest).first()
    return f"{n}x{int(total or 0) % 2**64:016x}"


def keep_keys(df: DataFrame, keys: DataFrame, key_columns: list[str]) -> DataFrame:
    """Rows of a stored ``df`` whose partition values (whole numbers) match a row of ``keys``.

    A semi-join for any number of keys. The comparison, true of every key, is what lets Spark
    turn the keys into a filter on the partitions, so that only theirs are read.
    """
    wanted = keys.select(*key_columns).distinct()
    for c in key_columns:
        wanted = wanted.where(F.col(c) >= F.lit(-(2**63)))
    return df.join(wanted, key_columns, "left_semi")


def _at(spark: SparkSession, name: str, do):
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(name)
    return do(path.getFileSystem(context._jsc.hadoopConfiguration()), path)


def delete_folder(spark: SparkSession, made: str) -> None:
    """Delete a folder that the caller itself has made in this run."""
    _at(spark, made, lambda fs, path: fs.delete(path, True))


def kept_rows(df: DataFrame, folder: str) -> DataFrame:
    """The rows of ``df``, written to the new ``folder`` once and read from there.

    For rows that are read several times: unlike a checkpoint, each reader takes only the columns it needs.
    """
    with settings(df.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class StoredTable:
    """A Parquet table at ``path`` exposed to SQL as view ``name``."""

    def __init__(self, spark: SparkSession, path: str, name: str,
                 partition_by: tuple[str, ...] = ("run_uuid",), order_by: str | None = "time",
                 casts: dict[str, str] | None = None, file_span_us: int = FILE_SPAN_US,
                 schema: str | None = None, file_bytes: int = FILE_BYTES, few_rows: bool = False):
        self.spark = spark
        self.path = path
        self.name = name
        self.partition_by = partition_by
        self.order_by = order_by
        self.casts = {"run_uuid": "bigint"} if casts is None else casts
        self.file_span_us = file_span_us
        self.schema = schema  # what a table never written to reads as, without rows
        self.file_bytes = file_bytes
        self.few_rows = few_rows  # a partition holds so few rows that making its file takes longer than writing them

    def _layout(self, df: DataFrame) -> DataFrame:
        if self.few_rows:
            # Dealt to a set number of tasks: by its size, a table of many small files would be written by one.
            tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            order = [self.order_by] if self.order_by in df.columns else []
            return df.repartition(tasks, *self.partition_by).sortWithinPartitions(*self.partition_by, *order)
        # A rebalance gathers the rows of a partition like a repartition, but spreads a large one over tasks.
        if self.order_by and self.order_by in df.columns:
            block = F.floor(F.unix_micros(F.col(self.order_by)) / F.lit(self.file_span_us))
            spread = df.withColumn("_file_block", block).hint("rebalance", *self.partition_by, "_file_block")
            return spread.drop("_file_block").sortWithinPartitions(*self.partition_by, self.order_by)
        return df.hint("rebalance", *self.partition_by).sortWithinPartitions(*self.partition_by)

    @property
    def _schema_path(self) -> str:
        return f"{self.path}.schema"

    def _writer(self, df: DataFrame):
        if not self._found(self._schema_path):
            # An empty table beside the data, so that a table without rows can be read.
            df.limit(0).coalesce(1).write.mode("ignore").parquet(self._schema_path)
        self.spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        return self._layout(df).write.partitionBy(*self.partition_by)

    def append(self, df: DataFrame) -> None:
        """Add ``df``'s rows; existing rows are kept."""
        self.finish_compaction()
        self._writer(df).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace the partitions (runs) present in ``df``; others stay as they are."""
        self.finish_compaction()
        self._writer(df).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def compact(self) -> None:
        """Rewrite the runs that lie in more files than they need, or whose files overlap in time.

        Each gets one file in time order, or, beyond ``file_bytes``, several that follow each other in time. Rows of one
        minute share a file. Other runs are left alone, and no row changes.

        The rows are first copied to a journal beside the table. If the job stops while it replaces files, the next
        ``compact``, ``append`` or ``replace_partitions`` ends its work from there; until then readers may miss runs.
        Only one job at a time may write to the table.
        """
        self.finish_compaction()
        if not self._found(self.path):
            return
        files = Window.partitionBy(*self.partition_by).orderBy("first", "last")
        sized = self._files().withColumn("overlaps", F.lag("last").over(files) > F.col("first"))
        scattered = (sized.groupBy(*self.partition_by)
                     .agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"), F.max("overlaps").alias("overlap"))
                     .where((F.col("files") > self._files_needed(F.col("bytes"))) | F.col("overlap")).select("run_uuid").distinct())
        scattered = scattered.checkpoint(eager=True)
        if scattered.isEmpty():
            return
        name = uuid.uuid4().hex
        journal = self._journal(name)
        journal.append(self.read_keys(scattered, ["run_uuid"], merge_schema=True))
        self._mark(f"{name}.ready")
        self._replace_from(journal)
        self._mark(f"{name}.done")
        for made in (journal.path, journal._schema_path):
            delete_folder(self.spark, made)

    def finish_compaction(self) -> None:
        """End a compaction that stopped while it replaced files. Its journal stays, marked as done."""
        if not self._found(f"{self.path}.journal"):
            return
        names = self._files_at(f"{self.path}.journal", lambda fs, path: {s.getPath().getName() for s in fs.listStatus(path)})
        for name in sorted(n.removesuffix(".ready") for n in names if n.endswith(".ready")):
            if f"{name}.done" not in names:
                self._replace_from(self._journal(name))
                self._mark(f"{name}.done")

    def _journal(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}.journal/{name}", name, self.partition_by, self.order_by, self.casts, self.file_span_us)

    def _mark(self, name: str) -> None:
        self._files_at(f"{self.path}.journal/{name}", lambda fs, path: fs.create(path, True).close())

    def _files_at(self, name: str, do):
        return _at(self.spark, name, do)

    def _files(self) -> DataFrame:
        """A row per stored file: its partition, ``bytes``, ``rows`` and ``first`` and ``last`` time."""
        return (self.read().groupBy(*self.partition_by, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
                .agg(F.count(F.lit(1)).alias("rows"), F.min(self.order_by).alias("first"), F.max(self.order_by).alias("last")))

    def _files_needed(self, size: Column) -> Column:
        # Files aim at a little less than the limit, as rows differ in size.
        return F.when(size <= self.file_bytes, 1).otherwise(F.ceil(size / (0.9 * self.file_bytes)))

    def _replace_from(self, journal: StoredTable) -> None:
        """Replace the journal's partitions by its rows, each file written by one task. Doing so again changes nothing."""
        by, size = list(self.partition_by), F.col("bytes")
        runs = (journal._files().groupBy(*by).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
                .withColumn("files", self._files_needed(size)).checkpoint(eager=True))
        small, more = runs.agg(F.sum(F.when(F.col("files") == 1, size)), F.sum(F.when(F.col("files") > 1, F.col("files")))).first()
        shared = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), (small or 0) // self.file_bytes + 1)

        # Runs of one file share tasks by a hash; every file of a larger run has a task of its own, in order of time.
        rows = journal.read().withColumn("_minute", F.floor(F.unix_micros(self.order_by) / F.lit(60_000_000)))
        earlier = Window.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        large = runs.where("files > 1").withColumn("start", F.coalesce(F.sum("files").over(earlier), F.lit(0)))  # a row per large run
        before = Window.partitionBy(*by).orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
        minutes = rows.groupBy(*by, "_minute").agg(F.count(F.lit(1)).alias("n")).join(large, by)
        place = F.floor(F.coalesce(F.sum("n").over(before), F.lit(0)) * F.col("files") / F.col("rows"))
        tasks = minutes.select(*by, "_minute", (shared + F.col("start") + place).alias("_task"))
        task = F.coalesce("_task", F.pmod(F.xxhash64(*by), F.lit(shared))).cast("int")
        dealt = rows.join(tasks, [*by, "_minute"], "left").withColumn("_task", task).repartitionById(shared + int(more or 0), F.col("_task"))
        self.spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        (dealt.drop("_task", "_minute").sortWithinPartitions(*by, self.order_by).write.partitionBy(*by)
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def exists(self) -> bool:
        """Whether the table has been written to yet, be it without rows."""
        return self._found(self._schema_path) or self._found(self.path)

    def _found(self, name: str) -> bool:
        try:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            path = jvm.org.apache.hadoop.fs.Path(name)
            return bool(path.getFileSystem(conf).exists(path))
        except AttributeError:  # no JVM gateway (Spark Connect): ask the reader instead
            try:
                self.spark.read.parquet(name).schema
                return True
            except AnalysisException:
                return False

    def read(self, merge_schema: bool = False, columns: list[str] | None = None) -> DataFrame:
        """The stored rows, with partition columns cast back to their types.

        Files are listed afresh on every call, so the result reflects the
        table as stored now. A table that holds no file yet, as after a delivery
        without rows or a first write that was interrupted, reads as empty. So does a table
        never written to, if its ``schema`` is known.
        """
        # Partitions are listed by jobs that by default have a task for each.
        tasks = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": self.spark.conf.get("spark.sql.shuffle.partitions")}
        try:
            with settings(self.spark, tasks):
                df = self.spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
            if self.schema and not self._found(self._schema_path):
                df = self.spark.createDataFrame([], self.schema)
            else:
                df = self.spark.read.parquet(self._schema_path)
        df = df.withColumns({c: F.col(c).cast(t) for c, t in self.casts.items() if c in df.columns})
        return df.select(*columns) if columns else df

    def read_keys(self, keys: DataFrame, key_columns: list[str], columns: list[str] | None = None,
                  merge_schema: bool = False) -> DataFrame:
        """Stored rows whose partition values (whole numbers) match a row of ``keys``."""
        return keep_keys(self.read(merge_schema, columns), keys, key_columns)

    def register(self, merge_schema: bool = False, columns: list[str] | None = None) -> DataFrame:
        """(Re-)register the view over the current files and return it."""
        df = self.read(merge_schema, columns)
        df.createOrReplaceTempView(self.name)
        return df

    def query(self, sql: str, merge_schema: bool = False) -> DataFrame:
        """Run caller SQL against the view ``name`` over the current files."""
        self.register(merge_schema)
        return self.spark.sql(sql)
