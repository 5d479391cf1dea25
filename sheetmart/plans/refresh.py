"""Refreshes that only stage what changed, are published as a whole and can be taken back.

A refresh archives the new responses, works out each request's status from the
archive's catalogue, and compares the digests of the chosen workbooks with those
of the refresh before.  Only contents never staged before are parsed; their
lines are kept per workbook content.  The staging tables are then put together
from the lines of the workbooks in use, and published in one commit with the
facts and the manifest.  A refresh that finds every workbook unchanged writes
nothing.

``store`` is the folder that keeps the archive and the staged lines from one
refresh to the next.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.operators import acquire as A
from sheetmart.operators import links as K
from sheetmart.operators import workbooks as W
from sheetmart.operators.lines import CITY_NEEDLE, DEFAULT_YEARS, quarantine
from sheetmart.operators.staging import stage_lines, students_view, teachers_view
from sheetmart.plans import acquisition, mart
from sheetmart.session import broadcast_within, hadoop_path, materialize, run_folder, shared_root
from sheetmart.sources import archive as AR
from sheetmart.sources import tables as T

MANIFEST_TABLE = "acquisition.manifest"
PUBLISHED = [mart.STUDENTS_TABLE, mart.TEACHERS_TABLE, mart.FACT_TABLE, MANIFEST_TABLE]
CONTENT = ["digest", "type"]
#: The moment that divides the earlier from the later refresh in the comparing jobs.
EARLIER_REFRESH = "2026-01-01T00:00:00Z"

_CONTENTS = "digest string, type string, batch string"
_LINES = "digest string, type string, year int, code string, name string, city string, count bigint, batch string"


def archived_outcomes(responses: DataFrame, catalogue: DataFrame, urls: DataFrame, max_urls: int) -> DataFrame:
    """The latest outcome of every wanted URL, from the catalogue alone: no body is read."""
    wanted = urls.where(F.col("url").isNotNull()).distinct()
    latest = A.latest_responses(responses, urls, max_urls)
    j = wanted.join(latest, "url", "left").join(catalogue, "fetch_id", "left")
    ok = F.col("digest").isNotNull()
    size = F.coalesce("size", F.lit(0))
    return j.select("url", "fetch_id", size.alias("size"), A.outcome_status(ok, size, F.col("is_workbook")).alias("status"))


def archived_records(spark: SparkSession, tables: str | acquisition.Snapshot, store: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Manifest records with the digest of each validated request's workbook, after archiving new responses."""
    responses = acquisition.file_responses(spark, tables)
    catalogue = AR.archive(responses, f"{store}/archive")
    chosen = materialize(acquisition.chosen_urls(spark, tables, years), run_folder(spark, "chosen"))
    urls = chosen.select("url").union(chosen.select("fallback_url"))
    outcomes = materialize(archived_outcomes(responses, catalogue, urls, 2 * chosen.count()), run_folder(spark, "outcomes"))
    records = A.manifest_records(chosen, outcomes).join(catalogue.select("fetch_id", "digest"), "fetch_id", "left")
    digest = F.when(F.col("status") == "validated", F.col("digest"))
    return materialize(records.select(*acquisition.MANIFEST_COLUMNS, "fetch_id", digest.alias("digest")), run_folder(spark, "records"))


def staged_contents(spark: SparkSession, wanted: DataFrame, store: str, years: Iterable[int], needle: str | None) -> DataFrame:
    """Staged lines of the wanted contents (digest, type); those not staged before are parsed and kept.

    Lines are kept apart for each list of years and city.  A batch counts only once
    its contents are listed, so a stopped run leaves nothing behind that is read.
    """
    settings = hashlib.sha256(repr((sorted(set(years)), needle)).encode()).hexdigest()[:16]
    root = f"{store}/staged-{settings}"
    new = materialize(wanted.distinct().join(_read(spark, f"{root}/contents", _CONTENTS), CONTENT, "left_anti")
                      .withColumn("fetch_id", F.xxhash64(*CONTENT)), run_folder(spark, "new-contents"))
    count = new.count()
    if count:
        batch = F.lit(uuid.uuid4().hex)
        books = new.select("fetch_id", "type", F.col("digest").alias("path"), F.lit(None).cast("bigint").alias("portal_id"))
        rows, _, mapping = acquisition.parsed_workbooks(spark, AR.archived_bodies(spark, f"{store}/archive", new, count), books)
        mapping = materialize(mapping, run_folder(spark, "mapping"))
        lines = W.workbook_lines(rows, mapping, books, count).drop("portal_id")
        kept = stage_lines(lines, years, needle, distinct=False).select(
            F.col("source_path").alias("digest"), F.col("source_table").alias("type"), "year", "code", "name", "city", "count", batch.alias("batch"))
        kept.write.mode("append").parquet(f"{root}/lines")
        quarantine(lines).withColumn("batch", batch).write.mode("append").parquet(f"{root}/quarantine")
        problems = mapping.where(F.size("problems") > 0).join(new.drop("type"), "fetch_id").select(*CONTENT, "problems", batch.alias("batch"))
        problems.write.mode("append").parquet(f"{root}/skipped")
        new.select(*CONTENT, batch.alias("batch")).write.mode("append").parquet(f"{root}/contents")
    staged = _read(spark, f"{root}/contents", _CONTENTS).join(wanted.groupBy(*CONTENT).agg(F.count(F.lit(1)).alias("requests")), CONTENT)
    lines = _read(spark, f"{root}/lines", _LINES).join(broadcast_within(staged, row_bytes=256), [*CONTENT, "batch"])
    # Several requests may have received the same workbook; each contributes its lines.
    return lines.withColumn("request", F.explode(F.sequence(F.lit(1), F.col("requests").cast("int"))))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    filesystem, target = hadoop_path(spark, path)
    return spark.read.schema(schema).parquet(path) if filesystem.exists(target) else spark.createDataFrame([], schema)


@dataclass
class Prepared:
    """What a refresh will publish, and how each request changed since the one before."""

    students: DataFrame
    teachers: DataFrame
    manifest: DataFrame
    changes: DataFrame


def compare_requests(before: DataFrame, after: DataFrame) -> DataFrame:
    """portal_id, type, year, old_status, status, change of every request of ``after``."""
    old = before.select(*K.REQUEST_KEY, F.col("status").alias("old_status"), F.col("digest").alias("old_digest"))
    now, then = F.col("digest").isNotNull(), F.col("old_digest").isNotNull()
    change = (
        F.when(now & then, F.when(F.col("digest") == F.col("old_digest"), "unchanged").otherwise("changed"))
        .when(now, "added").when(then, "removed").otherwise("none")
    )
    return after.join(old, K.REQUEST_KEY, "left").select(*K.REQUEST_KEY, "old_status", "status", change.alias("change"))


def published_manifest(spark: SparkSession, schema, warehouse: str | None = None) -> DataFrame:
    """The manifest of the refresh that readers see now; empty before the first one."""
    folder = T.current_tables(spark, warehouse).get(MANIFEST_TABLE)
    return spark.read.schema(schema).parquet(folder[0]) if folder else spark.createDataFrame([], schema)


def prepare(spark: SparkSession, tables: str | acquisition.Snapshot, store: str, years: Iterable[int] = DEFAULT_YEARS,
            needle: str | None = CITY_NEEDLE, warehouse: str | None = None) -> Prepared:
    """Archive, check and stage what is new, without changing any table."""
    years = sorted(set(years))
    records = archived_records(spark, tables, store, years).withColumn("staged_for", F.lit(f"{years} {needle}"))
    changes = materialize(compare_requests(published_manifest(spark, records.schema, warehouse), records), run_folder(spark, "changes"))
    lines = staged_contents(spark, records.where(F.col("digest").isNotNull()).select(*CONTENT), store, years, needle)
    students, teachers = (lines.where(F.col("type") == t) for t in ("matriculados", "docentes"))
    return Prepared(students_view(students), teachers_view(teachers), records, changes)


def refresh(spark: SparkSession, tables: str | acquisition.Snapshot, store: str | None = None, years: Iterable[int] = DEFAULT_YEARS,
            needle: str | None = CITY_NEEDLE, warehouse: str | None = None, always_write: bool = False) -> DataFrame:
    """Bring all tables up to date and return what happened to each request.

    Nothing is written if the published tables come from the same workbooks and
    statuses, unless ``always_write`` asks for a new version all the same.
    """
    new = prepare(spark, tables, store or f"{shared_root(spark)}/refresh", years, needle, warehouse)
    before = published_manifest(spark, new.manifest.schema, warehouse)
    same = T.from_one_refresh(spark, PUBLISHED, warehouse) and before.exceptAll(new.manifest).isEmpty() and new.manifest.exceptAll(before).isEmpty()
    if always_write or not same:
        mart.store_refresh(new.students, new.teachers, warehouse=warehouse, others={MANIFEST_TABLE: new.manifest})
    return new.changes


def incremental_refresh(spark: SparkSession, data_dir: str, before: str = EARLIER_REFRESH) -> DataFrame:
    """What a refresh over all fetches changes for each request after one over those made before ``before``."""
    store = run_folder(spark, "refresh-store")
    refresh(spark, acquisition.Snapshot(data_dir, before), store)
    return refresh(spark, data_dir, store)


def restore_refresh(spark: SparkSession, data_dir: str, before: str = EARLIER_REFRESH) -> DataFrame:
    """The mart as readers see it after a refresh that stopped midway, after its rerun, and after taking it back."""
    store, moments = run_folder(spark, "refresh-store"), []

    def look(moment: str) -> None:
        shown = spark.table(mart.MART_VIEW).select(F.lit(moment).alias("moment"), "*")
        moments.append(materialize(shown, run_folder(spark, moment)))

    refresh(spark, acquisition.Snapshot(data_dir, before), store, always_write=True)
    earlier = T.commits(spark)[-1].number
    # A run that ends after its first table leaves just this: a version that no commit names.
    T.Refresh(spark).write(mart.STUDENTS_TABLE, prepare(spark, data_dir, store).students)
    look("stopped")
    refresh(spark, data_dir, store)
    look("finished")
    T.restore(spark, earlier)
    look("restored")
    return moments[0].unionByName(moments[1]).unionByName(moments[2])


def table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes of each table version over four refreshes, the third of which is for one year only."""
    store, warehouse = run_folder(spark, "refresh-store"), run_folder(spark, "warehouse")
    runs = [(acquisition.Snapshot(data_dir, "2025-10-01T00:00:00Z"), DEFAULT_YEARS), (acquisition.Snapshot(data_dir, "2026-04-01T00:00:00Z"), DEFAULT_YEARS),
            (data_dir, [2024]), (data_dir, DEFAULT_YEARS)]
    for tables, years in runs:
        refresh(spark, tables, store, years, warehouse=warehouse, always_write=True)
    return T.table_growth(spark, warehouse).where(F.col("table_name") != MANIFEST_TABLE)


def archive_responses(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every distinct downloaded body: how often and when it was received, and how many requests use it now."""
    store = store or run_folder(spark, "archive")
    records = archived_records(spark, data_dir, store)
    records.write.mode("overwrite").parquet(f"{store}/manifest")
    uses = records.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.count(F.lit(1)).alias("requests"))
    received = acquisition.file_responses(spark, data_dir).select("fetch_id", "url", "fetched_at")
    bodies = AR.catalogue(spark, f"{store}/archive").join(received, "fetch_id").groupBy("digest", "size").agg(
        F.count(F.lit(1)).alias("responses"), F.count_distinct("url").alias("urls"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    return bodies.join(uses, "digest", "left").withColumn("requests", F.coalesce("requests", F.lit(0)).cast("bigint"))
