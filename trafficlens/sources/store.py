"""The fact store: stored views, cookie confirmations and an index of event ids.

Every load writes files of its own, which nobody reads until the load is committed::

    store/hits/load=<name>/date=2025-01-31/...     views, by day
    store/event_ids/load=<name>/bucket=17/...      ids of stored events, by hash
    store/confirmations/load=<name>/...
    store/commits/000000012                        the folders that readers read

A commit is one small file that names all folders of all tables, so a load's
tables appear together or not at all, and a load that was stopped leaves nothing
to readers. Merging small files is a commit too: it names merged folders in place
of those they came from. Files are never changed or removed; folders that no
commit names any more can be deleted once their readers are done.

Identity revision is applied when reading (``operators.identity.with_visitor``).
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trafficlens import schema
from trafficlens.operators.identity import stitch_identities
from trafficlens.session import configure

# Schema of each table, and the column by whose values its folders are split.
TABLES = {
    "hits": (schema.HITS, "date"),
    "event_ids": (schema.EVENT_IDS, "bucket"),
    "confirmations": (schema.CONFIRMATIONS, None),
    "quarantine": (schema.QUARANTINE, None),
}
BUCKETS = 64
# Files of at least this size are left alone when small ones are merged.
LARGE_FILE = 128 << 20


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of `path` and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` (on any Hadoop file system)."""
    hadoop_path, files = _file_system(spark, path)
    return files.exists(hadoop_path)


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names of files and folders in ``path`` but those that start with a dot or underscore."""
    hadoop_path, files = _file_system(spark, path)
    found = [status.getPath().getName() for status in files.listStatus(hadoop_path)] if files.exists(hadoop_path) else []
    return sorted(name for name in found if name[0] not in "._")


def _latest(spark: SparkSession, store: str) -> tuple[int, dict]:
    """Number and content of the latest commit; a commit file that isn't complete yet doesn't count."""
    base = os.path.join(store, "commits")
    for name in reversed(_names(spark, base)):
        hadoop_path, files = _file_system(spark, os.path.join(base, name))
        stream = files.open(hadoop_path)
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        try:
            return int(name), json.loads(text)
        except json.JSONDecodeError:
            continue
    return 0, {"batches": {}, **{table: [] for table in TABLES}}


def _commit(spark: SparkSession, store: str, change: Callable[[dict], dict]) -> None:
    """Write the next commit, changed from the latest; begins anew if another writer was faster."""
    exists = "org.apache.hadoop.fs.FileAlreadyExistsException"
    number = 0
    while True:
        latest, content = _latest(spark, store)
        number = max(latest, number) + 1
        hadoop_path, files = _file_system(spark, os.path.join(store, "commits", f"{number:09}"))
        text = json.dumps(change(content)).encode()
        try:
            stream = files.create(hadoop_path, False)
        except Exception as error:
            if exists not in str(error):
                raise
            continue
        stream.write(text)
        stream.close()
        return


def _written(df: DataFrame, store: str, table: str, load: str) -> list[str]:
    """Write one table of a load; returns its folders, seen from the table's own."""
    columns, split = TABLES[table]
    rows = df.select(*[F.col(f.name).cast(f.dataType) for f in columns])
    path = os.path.join(store, table, f"load={load}")
    # The hint lets adaptive execution spread a large day over tasks and write small ones as one file.
    if split is None:
        rows.hint("rebalance").write.parquet(path)
        return [f"load={load}"]
    rows.hint("rebalance", split).write.partitionBy(split).parquet(path)
    return [f"load={load}/{name}" for name in _names(df.sparkSession, path)]


def _scan(spark: SparkSession, store: str, table: str, folders: list[str]) -> DataFrame:
    """The files in ``folders``, with the name of their ``load``."""
    configure(spark)
    base = os.path.join(store, table)
    columns = StructType([*TABLES[table][0].fields]).add("load", "string")
    return spark.read.schema(columns).option("basePath", base).parquet(*[os.path.join(base, folder) for folder in folders])


def _read(spark: SparkSession, store: str, table: str, folders: list[str]) -> DataFrame:
    """The table's rows in ``folders``; columns that old files lack read as NULL."""
    columns, _ = TABLES[table]
    return _scan(spark, store, table, folders).select(*columns.names) if folders else spark.createDataFrame([], columns)


def _bucket(event_id: Column) -> Column:
    return F.pmod(F.xxhash64(event_id), F.lit(BUCKETS)).cast("int").alias("bucket")


def event_ids(hits: DataFrame) -> DataFrame:
    """Rows of the index: the ids of ``hits`` that have one, in lower case, with their bucket."""
    ids = hits.where(F.coalesce("event_id", F.lit("")) != "").select(F.lower("event_id").alias("event_id"))
    return ids.withColumn("bucket", _bucket(F.col("event_id")))


def is_committed(spark: SparkSession, store: str, stream: str, batch: int) -> bool:
    """Whether a stream's micro-batch, or a later one, is in the store."""
    return _latest(spark, store)[1]["batches"].get(stream, -1) >= batch


def append(spark: SparkSession, store: str, batch: tuple[str, int] | None = None, **tables: DataFrame) -> None:
    """Add rows to one or more tables of the store, visible together once all are written.

    Ids of added ``hits`` enter the index of event ids. ``batch`` names a stream and
    the number of its micro-batch: one that is already committed isn't added again.
    """
    if batch and is_committed(spark, store, *batch):
        return
    load = uuid.uuid4().hex
    added = {table: _written(df, store, table, load) for table, df in tables.items()}
    if "hits" in tables:
        added["event_ids"] = _written(event_ids(_read(spark, store, "hits", added["hits"])), store, "event_ids", load)

    def change(content: dict) -> dict:
        batches = content["batches"] | (dict([batch]) if batch else {})
        return {"batches": batches, **{table: content[table] + added.get(table, []) for table in TABLES}}

    _commit(spark, store, change)


def is_empty(spark: SparkSession, store: str) -> bool:
    """Whether nothing was ever committed to the store."""
    return _latest(spark, store)[0] == 0


def read(spark: SparkSession, store: str, table: str) -> DataFrame:
    """All committed rows of a table."""
    return _read(spark, store, table, _latest(spark, store)[1][table])


def read_hits(spark: SparkSession, store: str) -> DataFrame:
    return read(spark, store, "hits")


def read_confirmations(spark: SparkSession, store: str) -> DataFrame:
    return read(spark, store, "confirmations")


def ids_like(spark: SparkSession, store: str, events: DataFrame) -> DataFrame:
    """(event_id) of stored events in the buckets that ids of ``events`` fall into; no others are opened."""
    folders = _latest(spark, store)[1]["event_ids"]
    if folders:
        hit = {f"bucket={row.bucket}" for row in event_ids(events).select("bucket").distinct().collect()}
        folders = [folder for folder in folders if folder.split("/")[1] in hit]
    return _read(spark, store, "event_ids", folders).select("event_id")


def files_by_part(spark: SparkSession, store: str, table: str = "hits") -> DataFrame:
    """(part, folder, path, size, rows) of every file that readers of the table open.

    ``part`` is the day or bucket; the whole table is one part if it isn't split.
    """
    columns, split = TABLES[table]
    folders = _latest(spark, store)[1][table]
    if not folders:
        return spark.createDataFrame([], "part string, folder string, path string, size bigint, rows bigint")
    part = F.lit("") if split is None else F.coalesce(F.col(split).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
    folder = F.concat(F.lit("load="), "load", F.lit("" if split is None else f"/{split}="), part)
    names = part.alias("part"), folder.alias("folder"), F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
    return _scan(spark, store, table, folders).groupBy(*names).agg(F.count("*").alias("rows"))


def compact(spark: SparkSession, store: str) -> None:
    """Merge the small files that several loads left for the same day or the same bucket of ids.

    Readers see the old files or the merged ones, never both. A day is merged if
    it has small files in more than one folder, so compacting again without a new
    load writes nothing. Only names of folders pass through the driver.
    """
    for table in TABLES:
        folders = files_by_part(spark, store, table).groupBy("part", "folder").agg(F.max("size").alias("size"))
        small = folders.where(F.col("size") < LARGE_FILE).groupBy("part").agg(F.collect_list("folder").alias("folders"))
        old = {folder for row in small.where("size(folders) > 1").collect() for folder in row.folders}
        if not old:
            continue
        _replace(spark, store, table, old, _read(spark, store, table, sorted(old)))


def rewrite(spark: SparkSession, store: str, table: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Write a whole table anew; readers see the old rows until all new ones are there.

    Rows that another load commits in the meantime stay as they are.
    """
    old = _latest(spark, store)[1][table]
    _replace(spark, store, table, set(old), change(_read(spark, store, table, old)))


def _replace(spark: SparkSession, store: str, table: str, old: set[str], rows: DataFrame) -> None:
    """Commit `rows` in place of the folders `old`; if another run has replaced any of them, its rows stay."""
    new = _written(rows, store, table, uuid.uuid4().hex)

    def change(content: dict) -> dict:
        if not old <= set(content[table]):
            return content
        return content | {table: [folder for folder in content[table] if folder not in old] + new}

    _commit(spark, store, change)


def materialize_stitched(hits: DataFrame, confirmations: DataFrame, path: str) -> None:
    """Write the fact table with revised visitor ids, partitioned by day, replacing any earlier output.

    Only the partitions present in the output are replaced when dynamic
    partition overwrite is enabled; by default the whole folder is replaced.
    """
    stitched = stitch_identities(hits, confirmations)
    ordered = stitched.select(*[F.col(f.name).cast(f.dataType) for f in schema.HITS.fields])
    ordered.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)
