"""Sinks: stored tables that change together, the BI view and a JDBC copy.

A refresh writes a new version of each table into a folder of its own, under the
job's shared folder.  Committing it adds one small file to the commit log that
names the folder of every table, and then replaces one view, through which all
table names read.  So readers always see the tables of one refresh: a run that
stops between two writes changes nothing for them, a rerun leaves one copy, and
an earlier refresh is restored by naming its folders again.

Table names such as ``staging.students`` are views over that one view.  Spark reads
only the folder of the table asked for, with filters and columns pushed down.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheetmart.session import hadoop_path, shared_root

#: The view whose replacement switches all tables at once.
CURRENT = "sheetmart.current_tables"

_WRITTEN: set[str] = set()


@dataclass(frozen=True)
class Commit:
    """What one refresh made visible: per table name, its folder and its columns as DDL.

    ``number`` counts from 1; ``written`` names the tables that this refresh wrote anew.
    """

    number: int
    tables: dict[str, tuple[str, str]]
    written: list[str]


def warehouse_root(spark: SparkSession, warehouse: str | None = None) -> str:
    """Folder holding the tables' files and their commit log (shared storage on a cluster)."""
    return (warehouse or f"{shared_root(spark)}/warehouse").rstrip("/")


def commits(spark: SparkSession, warehouse: str | None = None) -> list[Commit]:
    """All commits, the newest last."""
    filesystem, log = hadoop_path(spark, f"{warehouse_root(spark, warehouse)}/commits")
    names = [s.getPath() for s in filesystem.listStatus(log)] if filesystem.exists(log) else []
    return [_read_commit(spark, n.toString()) for n in sorted(names, key=lambda n: n.getName()) if n.getName().endswith(".json")]


def _read_commit(spark: SparkSession, path: str) -> Commit:
    filesystem, target = hadoop_path(spark, path)
    stream = filesystem.open(target)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    content = json.loads(text)
    return Commit(int(path.rsplit("/", 1)[1].removesuffix(".json")), {k: tuple(v) for k, v in content["tables"].items()}, content["written"])


def current_tables(spark: SparkSession, warehouse: str | None = None) -> dict[str, tuple[str, str]]:
    """Folder and columns of each table as the newest commit names them."""
    filesystem, log = hadoop_path(spark, f"{warehouse_root(spark, warehouse)}/commits")
    names = [s.getPath().toString() for s in filesystem.listStatus(log)] if filesystem.exists(log) else []
    newest = max((n for n in names if n.endswith(".json")), default=None)
    return _read_commit(spark, newest).tables if newest else {}


def _commit(spark: SparkSession, warehouse: str | None, tables: dict[str, tuple[str, str]], written: list[str]) -> int:
    """Add a commit and switch all readers to it; fails if another run committed meanwhile."""
    root = f"{warehouse_root(spark, warehouse)}/commits"
    filesystem, log = hadoop_path(spark, root)
    filesystem.mkdirs(log)
    taken = [s.getPath().getName() for s in filesystem.listStatus(log)]
    number = 1 + max((int(n.removesuffix(".json")) for n in taken if n.endswith(".json")), default=0)
    _, part = hadoop_path(spark, f"{root}/_{uuid.uuid4().hex}.part")
    _, final = hadoop_path(spark, f"{root}/{number:012d}.json")
    out = filesystem.create(part)
    out.write(bytearray(json.dumps({"tables": tables, "written": written}).encode()))
    out.close()
    if filesystem.exists(final) or not filesystem.rename(part, final):
        raise RuntimeError(f"another run committed refresh {number} of {root} at the same time")
    show_tables(spark, tables)
    return number


def show_tables(spark: SparkSession, tables: dict[str, tuple[str, str]]) -> None:
    """Point every table name at the given folders, all in one step."""
    schemas = {name: StructType.fromDDL(ddl) for name, (_, ddl) in tables.items()}
    columns = [(name, f) for name, schema in schemas.items() for f in schema.fields]
    branches = []
    for name, (folder, _) in tables.items():
        shown = [f"`{f.name}`" if owner == name else f"CAST(NULL AS {f.dataType.simpleString()})" for owner, f in columns]
        named = ", ".join(f"{s} AS `{owner}/{f.name}`" for s, (owner, f) in zip(shown, columns))
        branches.append(f"SELECT '{name}' AS table_name, {named} FROM parquet.`{folder}`")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {CURRENT.partition('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {CURRENT} AS {' UNION ALL '.join(branches)}")
    for name, schema in schemas.items():
        if db := name.rpartition(".")[0]:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}`")
        named = ", ".join(f"`{name}/{f.name}` AS `{f.name}`" for f in schema.fields)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {named} FROM {CURRENT} WHERE table_name = '{name}'")


class Refresh:
    """New versions of one or more tables, which readers see together after ``commit``."""

    def __init__(self, spark: SparkSession, warehouse: str | None = None):
        self.spark, self.warehouse = spark, warehouse
        self.written: dict[str, tuple[str, str]] = {}

    def write(self, name: str, df: DataFrame, on_empty: str = "replace") -> DataFrame:
        """Write the table's next version and return its rows as stored.

        ``on_empty="keep"`` keeps the earlier version when ``df`` has no rows, the
        literal rule of loaders that return early on an empty input.
        """
        if on_empty not in ("replace", "keep"):
            raise ValueError(f"on_empty must be 'replace' or 'keep', not {on_empty!r}")
        earlier = current_tables(self.spark, self.warehouse).get(name) if on_empty == "keep" else None
        if earlier and df.isEmpty():
            return self.spark.read.schema(earlier[1]).parquet(earlier[0])
        folder = f"{warehouse_root(self.spark, self.warehouse)}/{name.replace('.', '/')}/version-{time.time_ns():020d}"
        df.write.mode("errorifexists").parquet(folder)
        _WRITTEN.add(folder)
        self.written[name] = folder, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        return self.spark.read.schema(df.schema).parquet(folder)

    def commit(self) -> int:
        """Show the written versions, with the other tables as they are; returns the refresh's number."""
        tables = current_tables(self.spark, self.warehouse) | self.written
        return _commit(self.spark, self.warehouse, tables, sorted(self.written))


def restore(spark: SparkSession, number: int, warehouse: str | None = None) -> int:
    """Show all tables as refresh ``number`` left them, as a new commit; nothing is computed again."""
    wanted = next((c for c in commits(spark, warehouse) if c.number == number), None)
    if wanted is None:
        raise ValueError(f"no refresh {number} under {warehouse_root(spark, warehouse)}")
    return _commit(spark, warehouse, wanted.tables, [])


def from_one_refresh(spark: SparkSession, names: list[str], warehouse: str | None = None) -> bool:
    """Whether the current versions of the named tables were all written by the same refresh."""
    now = current_tables(spark, warehouse)
    return any(set(names) <= set(c.written) and all(c.tables[n] == now.get(n) for n in names) for c in commits(spark, warehouse))


def drop_old_versions(spark: SparkSession, keep: int, warehouse: str | None = None) -> list[str]:
    """Remove table versions that none of the last ``keep`` commits names.

    Only folders that this program wrote are removed.  The others are returned,
    for whoever owns the storage: another program may still read them.
    """
    log = commits(spark, warehouse)
    kept = {folder for c in log[-keep:] for folder, _ in c.tables.values()}
    others = []
    for folder in sorted({folder for c in log[:-keep] for folder, _ in c.tables.values()} - kept):
        filesystem, path = hadoop_path(spark, folder)
        if folder in _WRITTEN:
            filesystem.delete(path, True)
            _WRITTEN.remove(folder)
        elif filesystem.exists(path):
            others.append(folder)
    return others


def table_growth(spark: SparkSession, warehouse: str | None = None) -> DataFrame:
    """table_name, version, rows, row_change, files, bytes of every stored version, numbered by its refresh.

    Tasks take row counts from the files' footers and sizes from the listing;
    no column is read.
    """
    stored: dict[str, list[tuple[int, str, str]]] = {}
    for commit in commits(spark, warehouse):
        for name in commit.written:
            filesystem, path = hadoop_path(spark, commit.tables[name][0])
            if filesystem.exists(path):
                stored.setdefault(name, []).append((commit.number, *commit.tables[name]))
    result = spark.createDataFrame([], "table_name string, version int, rows bigint, row_change bigint, files bigint, bytes bigint")
    for name, versions in stored.items():
        folders = [folder for _, folder, _ in versions]
        numbers = spark.createDataFrame([(number, folder.rsplit("/", 1)[1]) for number, folder, _ in versions], "version int, leaf string")
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders)
        files = files.groupBy(_folder_of(F.col("path"))).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
        rows = spark.read.schema(versions[-1][2]).parquet(*folders).groupBy(_folder_of(F.col("_metadata.file_path"))).agg(F.count(F.lit(1)).alias("rows"))
        report = numbers.join(rows, "leaf", "left").join(files, "leaf", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
        change = F.col("rows") - F.lag("rows").over(Window.partitionBy("table_name").orderBy("version"))
        report = report.withColumn("table_name", F.lit(name)).withColumn("row_change", change)
        result = result.unionByName(report.select(*result.columns))
    return result


def _folder_of(path: Column) -> Column:
    """Name of the folder that holds the file at ``path``."""
    return F.element_at(F.split(path, "/"), -2).alias("leaf")


def ensure_table(spark: SparkSession, name: str, schema: StructType, warehouse: str | None = None) -> None:
    """Create the table without rows, and its schema (database), when absent; else show it as it is."""
    tables = current_tables(spark, warehouse)
    if name in tables:
        show_tables(spark, tables)
    else:
        new = Refresh(spark, warehouse)
        new.write(name, spark.createDataFrame([], schema))
        new.commit()


def overwrite_table(df: DataFrame, name: str, on_empty: str = "replace", warehouse: str | None = None) -> bool:
    """Replace one table's contents with ``df``; returns whether it wrote (see ``Refresh.write``)."""
    new = Refresh(df.sparkSession, warehouse)
    new.write(name, df, on_empty)
    if not new.written:
        ensure_table(df.sparkSession, name, df.schema, warehouse)
        return False
    new.commit()
    return True


def publish_view(spark: SparkSession, view: str, table: str) -> DataFrame:
    """Create or replace a view exposing every column of ``table``; no data is copied."""
    db, _, _ = view.rpartition(".")
    if db:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}`")
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {cols} FROM {table}")
    return spark.table(view)


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batchsize: int = 1000,
    properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Replace a database table's rows with ``df`` in insert batches.

    The table is created when absent; an existing one is truncated (kept
    with its definition and grants) and refilled.  ``num_partitions`` bounds
    the number of concurrent connections opened by the executors.
    """
    writer = df if num_partitions is None else df.coalesce(num_partitions)
    opts = {"truncate": "true", "batchsize": str(batchsize)}
    opts.update(properties or {})
    writer.write.mode("overwrite").options(**opts).jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table back through the same connection URL."""
    return spark.read.options(**(properties or {})).jdbc(url, table)
