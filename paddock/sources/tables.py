"""Stored Parquet tables: a handle with a fixed schema, staged writes and publishing.

Plain Parquet has no transaction log, so every write here is staged: the
new rows are written completely to a sibling folder first, and only then
published.

* A staged folder that is complete gets the name that marks it as ready.
* A whole-table write then moves the old table aside and the ready one into
  place.  A first write is one rename, so a reader sees either no table or
  the whole table.
* A partition write does the same for each folder it touches, several at a time;
  every other folder keeps its files.

A stop while a table is published loses nothing: the ready folder is still
there, and the next ``exists`` or write finishes publishing it first.

A plan whose input is the target table itself is safe either way: all of
its reading is done before anything is replaced.  One writer per table at
a time is assumed.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_MARKER = "_published_by"
#: Partition folders that are moved at a time.
PUBLISHERS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this module created in the current run (staging, replaced copies)."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path`` with a declared schema and optional partition column.

    Every partition value has a folder of its own, unless ``together`` neighbouring
    ones (whole numbers) share a folder.  A column with very many values needs that:
    folders cost far more time than rows.  There are at most ``folders`` then, and one
    for NULL.  Both numbers belong to the stored table and stay as they were when it was written.
    """

    path: str
    schema: T.StructType
    partition_by: str | None = None
    together: int = 1
    folders: int = 64

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def folder_column(self) -> str | None:
        """The column that names the folders."""
        return self.partition_by if self.together == 1 else f"{self.partition_by}_folder"

    def with_folder(self, df: DataFrame) -> DataFrame:
        """``df`` with the folder of each row; a NULL partition value has a folder of its own."""
        if self.together == 1 or self.folder_column in df.columns:
            return df
        return df.withColumn(self.folder_column, F.expr(f"cast(pmod(`{self.partition_by}` div {self.together}, {self.folders}) as int)"))

    def as_written(self, spark: SparkSession) -> StoredTable:
        """This table with the kind of folders it has: an older one may have a folder for every value."""
        if self.together == 1 or not self.exists(spark):
            return self
        fs, hpath = _fs(spark, self.path)
        by_value = any(status.getPath().getName().startswith(f"{self.partition_by}=") for status in fs.listStatus(hpath))
        return replace(self, together=1) if by_value else self

    def exists(self, spark: SparkSession) -> bool:
        self._publish(spark, interrupted=True)
        return path_exists(spark, self.path)

    def _publish(self, spark: SparkSession, interrupted: bool = False) -> None:
        """Put what is ready in place; does nothing if nothing is ready.

        What an interrupted run replaced is left beside the table, not deleted.
        """
        whole, parts = f"{self.path}.__ready", f"{self.path}.__ready-partitions"
        replaced = f"{self.path}.__replaced-{uuid.uuid4().hex[:12]}"
        if path_exists(spark, whole):
            if path_exists(spark, self.path):
                rename(spark, self.path, replaced)
            rename(spark, whole, self.path)
        if path_exists(spark, parts):
            fs, hpath = _fs(spark, replaced)
            fs.mkdirs(hpath)
            there = {status.getPath().getName() for status in fs.listStatus(_fs(spark, self.path)[1])}

            def move(name: str) -> None:
                if name in there:
                    rename(spark, f"{self.path}/{name}", f"{replaced}/{name}")
                rename(spark, f"{parts}/{name}", f"{self.path}/{name}")

            entries = list(fs.listStatus(_fs(spark, parts)[1]))
            folders = [status.getPath().getName() for status in entries if status.isDirectory()]
            with ThreadPoolExecutor(PUBLISHERS) as pool:
                list(pool.map(move, folders))
            # The run's marker moves last: a table has it only with all partitions of the run.
            if RUN_MARKER in {status.getPath().getName() for status in entries}:
                move(RUN_MARKER)
            rename(spark, parts, f"{replaced}/published")
        if path_exists(spark, replaced) and not interrupted:
            delete_own(spark, replaced)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read with the declared schema (partition values keep their declared type)
        and restore the declared column order."""
        return spark.read.schema(self.schema).parquet(self.path).select(*self.columns)

    def read_folders(self, spark: SparkSession) -> DataFrame:
        """Like ``read``, with the column that names the folders."""
        if self.together == 1:
            return self.read(spark)
        schema = T.StructType([*self.schema.fields, T.StructField(self.folder_column, T.IntegerType())])
        return spark.read.schema(schema).parquet(self.path).select(*self.columns, self.folder_column)

    def _conform(self, df: DataFrame, *more: str) -> DataFrame:
        """Align a frame to the table by column name, casting to the declared types; ``more`` columns stay."""
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"{self.path}: input lacks columns {missing}")
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields], *more)

    def by_folder(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the column that names the folders, all rows of a folder in one task.

        So each folder is written by one task as one file rather than by every task as many files.

        The task count is fixed to at least the cluster's parallelism: left to
        adaptive coalescing, a small write with many partition values would
        run in one task that creates every folder in turn.
        """
        spark = rows.sparkSession
        width = max(spark.sparkContext.defaultParallelism,
                    int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
        if self.together == 1:
            return rows.repartition(width, self.partition_by)
        return self.with_folder(rows).repartition(min(width, 2 * self.folders), self.folder_column)

    def _stage(self, df: DataFrame, run_id: str | None, dealt: bool = False) -> str:
        """Write ``df`` beside the table; ``dealt`` rows come from ``by_folder`` and are not shuffled again."""
        spark = df.sparkSession
        staging = f"{self.path}.__staging-{uuid.uuid4().hex[:12]}"
        rows = self._conform(df, self.folder_column) if dealt else self._conform(df)
        if self.partition_by and not dealt:
            rows = self.by_folder(rows)
        if self.together > 1:  # rows of one partition value lie together
            rows = rows.sortWithinPartitions(self.folder_column, self.partition_by)
        writer = rows.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.folder_column)
        writer.parquet(staging)
        if run_id:
            write_text(spark, f"{staging}/{RUN_MARKER}", run_id)
        return staging

    def published_by(self, spark: SparkSession) -> str | None:
        """The run id recorded with the current contents, if any."""
        return read_text(spark, f"{self.path}/{RUN_MARKER}")

    def overwrite(self, df: DataFrame, run_id: str | None = None, before_publish=None, dealt: bool = False) -> None:
        """Replace the whole table (and its partitions) with ``df``."""
        spark = df.sparkSession
        staging = self._stage(df, run_id, dealt)
        if before_publish is not None:
            before_publish()
        self._publish(spark, interrupted=True)
        rename(spark, staging, f"{self.path}.__ready")
        self._publish(spark)

    def overwrite_partitions(self, df: DataFrame, run_id: str | None = None, named: DataFrame | None = None) -> None:
        """Replace only the partitions present in ``df``; others keep their files.

        Partitions in ``named``, a column of numbers, are replaced even if ``df`` has
        no rows for them, and are empty then.

        NULL partition values form a partition of their own, replaced only
        when ``df`` has such rows.  The new partitions are written completely
        beside the table first, so ``df`` may read the table itself, and a
        failed job replaces nothing.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned")
        spark = df.sparkSession
        table = self.as_written(spark)
        if table.together == 1 or not table.exists(spark):
            table.overwrite_folders(df, run_id, named)
            return
        part, folder = self.partition_by, self.folder_column
        values = df.select(F.col(part).alias("__part"))
        if named is not None:
            values = values.union(named)
        values = values.distinct()
        folders = table.with_folder(values.withColumnRenamed("__part", part)).select(folder).distinct()
        touched = [row[0] for row in folders.collect()]
        # Rows of other values in the same folders stay; NULL has a folder of its own.
        beside = table.read_folders(spark).where(F.col(folder).isin([f for f in touched if f is not None])) \
            .join(values, F.col(part) == F.col("__part"), "left_anti").select(*self.columns)
        table.overwrite_folders(self._conform(df).unionByName(beside), run_id, None if named is None else folders)

    def overwrite_folders(self, df: DataFrame, run_id: str | None = None, named: DataFrame | None = None,
                          before_publish=None, dealt: bool = False) -> None:
        """Replace the folders that ``df`` has rows for, and those in ``named``, by exactly these rows.

        When ``before_publish`` raises, what was staged is deleted and nothing is replaced.
        """
        spark = df.sparkSession
        if not self.exists(spark):
            self.overwrite(df, run_id, before_publish, dealt)
            return
        staging = self._stage(df, run_id, dealt)
        if before_publish is not None:
            try:
                before_publish()
            except Exception:
                delete_own(spark, staging)
                raise
        for row in named.distinct().collect() if named is not None else ():
            value = "__HIVE_DEFAULT_PARTITION__" if row[0] is None else row[0]
            fs, hpath = _fs(spark, f"{staging}/{self.folder_column}={value}")
            fs.mkdirs(hpath)
        rename(spark, staging, f"{self.path}.__ready-partitions")
        self._publish(spark)

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the table empty, with its schema, unless it exists."""
        if not self.exists(spark):
            self.overwrite(spark.createDataFrame([], self.schema))
