"""Acquisition jobs: from recorded portal pages and file responses to the
manifest, the raw zone, staged workbook lines and the ratio mart.

A run has three phases:

1. discovery - latest page per portal, workbook links, one URL per request
   (the discovered link, else the catalog backup);
2. acquisition - the latest response to each URL, validation, a manifest
   record per request (with one retry from the backup URL), the manifest
   written as JSON Lines and validated bodies stored in the raw zone;
3. staging - validated workbooks read from the raw zone, headers mapped,
   lines filtered by year, count and city, staging and fact tables
   overwritten and the mart view published.

``run_validate_only`` stops after phase 2, ``rerun_from_manifest`` runs
phase 3 alone from what phase 2 stored, ``run_strict`` fails before any table
write when anything did not validate.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.operators import acquire as A
from sheetmart.operators import links as K
from sheetmart.operators import workbooks as W
from sheetmart.operators.lines import CITY_NEEDLE, DEFAULT_YEARS, quarantine
from sheetmart.operators.staging import stage_lines, students_view, teachers_view
from sheetmart.plans import mart
from sheetmart.plans.inputs import table_path
from sheetmart.session import broadcast_within, materialize, run_folder, shared_root
from sheetmart.sources import manifest as MF
from sheetmart.sources import rawzone as RZ
from sheetmart.sources.workbook_files import read_workbooks

MANIFEST_COLUMNS = MF.MANIFEST_COLUMNS

# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect) for the steps that need no HTML or workbook parsing.

FETCH_PAGES_SQL = """
SELECT portal_id, page_id, url, CASE WHEN http_status = 200 THEN html END AS html
FROM (SELECT *, row_number() OVER (PARTITION BY portal_id ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM portal_pages) p
WHERE rn = 1
"""

REQUEST_GRID_SQL = """
SELECT portal_id, type, year,
       CASE type WHEN 'docentes' THEN 'Docentes ' ELSE 'Estudiantes Matriculados ' END || year::VARCHAR AS label
FROM (SELECT DISTINCT portal_id FROM portal_pages) p,
     (VALUES ('docentes'), ('matriculados')) t(type),
     (VALUES (2022), (2023), (2024)) y(year)
"""

DATASET_LABEL_SQL = """
SELECT type, year,
       CASE type WHEN 'docentes' THEN 'Docentes ' ELSE 'Estudiantes Matriculados ' END || year::VARCHAR AS label
FROM (SELECT DISTINCT year FROM fallback_urls) y, (VALUES ('docentes'), ('matriculados')) t(type)
"""

APPLY_FALLBACK_SQL = f"""
SELECT r.portal_id, r.type, r.year, f.fallback_url
FROM ({REQUEST_GRID_SQL}) r
LEFT JOIN (SELECT portal_id, dataset_type, year, min(url) AS fallback_url FROM fallback_urls
           WHERE url IS NOT NULL AND url <> '' GROUP BY ALL) f
  ON r.portal_id = f.portal_id AND r.type = f.dataset_type AND r.year = f.year
"""


class StrictRunError(RuntimeError):
    """Raised by a strict run; the message names every failing item."""


# ---------------------------------------------------------------------------
# Inputs.


@dataclass(frozen=True)
class Snapshot:
    """The tables of a folder as they stood at a moment: nothing that was fetched from then on.

    Every job here takes a snapshot in place of a folder.  ``before`` is a
    timestamp text with its time zone, such as '2026-01-01T00:00:00Z'.
    """

    data_dir: str
    before: str


def _read(spark: SparkSession, data_dir: str | Snapshot, name: str) -> DataFrame:
    if not isinstance(data_dir, Snapshot):
        return spark.read.parquet(table_path(data_dir, name))
    table = spark.read.parquet(table_path(data_dir.data_dir, name))
    return table.where(F.col("fetched_at") < F.lit(data_dir.before).cast("timestamp")) if "fetched_at" in table.columns else table


def portal_pages(spark, data_dir):
    return _read(spark, data_dir, "portal_pages")


def fallback_catalog(spark, data_dir):
    return _read(spark, data_dir, "fallback_urls")


def file_responses(spark, data_dir):
    return _read(spark, data_dir, "file_fetches")


# ---------------------------------------------------------------------------
# Discovery.


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """portal_id, page_id, url, html (null unless the latest fetch returned 200)."""
    return K.latest_pages(portal_pages(spark, data_dir))


def _anchors(spark, data_dir) -> DataFrame:
    return K.page_anchors(fetch_pages(spark, data_dir))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """portal_id, pos, text, href of every anchor with an href."""
    return _anchors(spark, data_dir).select("portal_id", "pos", "text", "href")


def filter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anchors whose href ends in '.xlsx', any case."""
    return K.workbook_links(_anchors(spark, data_dir)).select("portal_id", "pos", "text", "href")


def resolve_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """portal_id, pos, text, url (absolute) of every workbook link."""
    return K.resolve_links(K.workbook_links(_anchors(spark, data_dir)))


def dedupe_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link map: portal_id, text, pos, url."""
    return K.link_map(resolve_urls(spark, data_dir)).select("portal_id", "text", "pos", "url")


def request_grid(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """portal_id, type, year, label of every request of a run."""
    return K.request_grid(portal_pages(spark, data_dir), years)


def dataset_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """type, year, label for both types and every year of the fallback catalog."""
    years = fallback_catalog(spark, data_dir).select("year").distinct()
    types = F.explode(F.array(*[F.lit(t) for t in K.DATASET_TYPES]))
    pairs = years.select(types.alias("type"), "year")
    return pairs.select("type", "year", K.dataset_label("type", "year").alias("label"))


def match_links(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """portal_id, type, year, url, pos of the link chosen for each request."""
    return K.match_links(request_grid(spark, data_dir, years), dedupe_links(spark, data_dir), years)


def apply_fallback(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """portal_id, type, year, fallback_url of each request."""
    return K.fallback_links(request_grid(spark, data_dir, years), fallback_catalog(spark, data_dir))


def chosen_urls(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """portal_id, type, year, url, source, fallback_url of each request."""
    return K.choose_urls(match_links(spark, data_dir, years), apply_fallback(spark, data_dir, years))


def choose_urls(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """portal_id, type, year, url, source of each request."""
    return chosen_urls(spark, data_dir, years).select(*K.REQUEST_KEY, "url", "source")


# ---------------------------------------------------------------------------
# Acquisition.


def _outcomes(spark, data_dir, chosen: DataFrame, retry: bool) -> DataFrame:
    """Outcomes of every chosen URL and, with ``retry``, of the backups for discovered URLs that failed.

    ``chosen`` is a written table, so its count is cheap; it bounds the URLs of either pass.
    """
    fetches, requests = file_responses(spark, data_dir), chosen.count()
    first = materialize(A.url_outcomes(fetches, chosen, requests), run_folder(spark, "outcomes"))
    if not retry:
        return first
    failed = first.where(F.col("status") != "validated").select("url")
    again = chosen.where((F.col("source") == "discovered") & F.col("fallback_url").isNotNull()).join(failed, "url", "left_semi")
    backups = again.select(F.col("fallback_url").alias("url")).join(first.select("url"), "url", "left_anti")
    backups = materialize(backups.distinct(), run_folder(spark, "backups"))
    return first.unionByName(materialize(A.url_outcomes(fetches, backups, requests), run_folder(spark, "outcomes")))


def manifest_records(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS,
                     retry: bool = True) -> DataFrame:
    """Manifest records (with fetch_id), materialized once under the shared folder."""
    chosen = materialize(chosen_urls(spark, data_dir, years), run_folder(spark, "chosen"))
    records = A.manifest_records(chosen, _outcomes(spark, data_dir, chosen, retry), retry=retry)
    return materialize(records, run_folder(spark, "records"))


def fetch_files(spark: SparkSession, data_dir: str, raw_zone: str | None = None,
                years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """portal_id, type, year, url, fetch_id, dest, ok; ok bodies stored at dest in the raw zone."""
    chosen = materialize(chosen_urls(spark, data_dir, years), run_folder(spark, "chosen"))
    fetched = materialize(A.fetch_files(chosen, _outcomes(spark, data_dir, chosen, retry=False)), run_folder(spark, "fetched"))
    ok = fetched.where("ok").select("fetch_id", "dest")
    bodies = file_responses(spark, data_dir).select("fetch_id", "body").join(broadcast_within(ok), "fetch_id")
    RZ.store_bodies(bodies, raw_zone or run_folder(spark, "raw")).write.format("noop").mode("overwrite").save()
    return fetched


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """fetch_id, size, is_valid for every response with a body."""
    return A.validate_bodies(file_responses(spark, data_dir))


def build_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per request, single pass, no retry."""
    return manifest_records(spark, data_dir, retry=False).select(*MANIFEST_COLUMNS)


def fallback_second_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per request, a failed discovered file retried from its backup URL."""
    return manifest_records(spark, data_dir).select(*MANIFEST_COLUMNS)


def write_manifest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the manifest as JSON Lines (replacing the current one) and read it back."""
    root = root or f"{shared_root(spark)}/manifest"
    MF.write_manifest(manifest_records(spark, data_dir), root)
    return MF.read_manifest(spark, root)


def check_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """portal_id, request, status of every record that did not validate."""
    return A.failed_requests(manifest_records(spark, data_dir))


def route_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """portal_id, type, year, path, side of every validated record."""
    return A.route_validated(manifest_records(spark, data_dir))


def manifest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """type, year, status, requests, bytes."""
    return A.manifest_summary(manifest_records(spark, data_dir))


# ---------------------------------------------------------------------------
# Workbook contents.


def _valid_bodies(spark, data_dir) -> DataFrame:
    fetches = file_responses(spark, data_dir).where(F.col("body").isNotNull())
    return fetches.where(A.workbook_check("body")).select("fetch_id", "body")


def read_xlsx(spark: SparkSession, data_dir: str) -> DataFrame:
    """fetch_id, row_num, col_pos, header, value of every valid workbook's first sheet."""
    return W.sheet_cells(_valid_bodies(spark, data_dir))


def read_stored_workbooks(spark: SparkSession, data_dir: str, raw_zone: str | None = None) -> DataFrame:
    """path, row_num, col_pos, header, value of every readable workbook of the raw zone, read by file.

    Requests that received no readable workbook have no rows.
    """
    raw_zone = raw_zone or run_folder(spark, "raw")
    fetch_files(spark, data_dir, raw_zone)
    return read_workbooks(spark, raw_zone, ignoreCorruptFiles="true")


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """fetch_id, col_pos, header, name of every valid workbook's header."""
    return W.header_names(W.sheet_rows(_valid_bodies(spark, data_dir), with_data=False))


def header_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """fetch_id, name, headers where two or more headers share a normalized name."""
    return W.header_collisions(normalize_columns(spark, data_dir))


def _validated_books(records: DataFrame) -> DataFrame:
    return records.where(F.col("status") == "validated").select("fetch_id", *K.REQUEST_KEY, "path")


def parsed_workbooks(spark: SparkSession, bodies: DataFrame, books: DataFrame,
                     with_data: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rows, names, mapping) of the given workbooks; rows are parsed once and stored."""
    rows = materialize(W.sheet_rows(bodies, with_data), run_folder(spark, "sheet-rows"))
    names = W.header_names(rows)
    mapping = W.column_mapping(names, books)
    return rows, names, mapping


def skipped_workbooks(mapping: DataFrame, books: DataFrame) -> DataFrame:
    """portal_id, type, year, fetch_id, problem: one row per workbook and problem."""
    bad = mapping.where(F.size("problems") > 0).select("fetch_id", F.explode("problems").alias("problem"))
    shown = F.col("response_id" if "response_id" in books.columns else "fetch_id").alias("fetch_id")
    return books.join(bad, "fetch_id").select(*K.REQUEST_KEY, shown, "problem")


def staged_workbook_lines(rows, mapping, books, years=DEFAULT_YEARS, needle=CITY_NEEDLE,
                          books_rows: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept, left_out): kept staged lines with portal_id and type, and the quarantine."""
    books_rows = books.count() if books_rows is None else books_rows
    lines = W.workbook_lines(rows, mapping, books, books_rows).drop("portal_id")
    kept = stage_lines(lines, years, needle, distinct=False)
    portal = books.select(F.col("path").alias("source_path"), "portal_id")
    kept = kept.join(broadcast_within(portal, rows=books_rows), "source_path")
    return kept, quarantine(lines)


def books_and_bodies(spark, data_dir, records):
    """Validated requests and their bodies, under an id per request: several requests may share one response."""
    books = _validated_books(records).withColumn("response_id", F.col("fetch_id")).withColumn("fetch_id", F.xxhash64("path"))
    responses = file_responses(spark, data_dir).select(F.col("fetch_id").alias("response_id"), "body")
    bodies = responses.join(broadcast_within(books.select("response_id", "fetch_id")), "response_id")
    return books, bodies.select("fetch_id", "body")


def stage_workbooks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """portal_id, type, year, ies_code, ies_name, sede_city, count of every kept workbook line.

    Skipped workbooks and left-out lines are written under ``out``.
    """
    out = out or run_folder(spark, "stage-workbooks")
    books, bodies = books_and_bodies(spark, data_dir, manifest_records(spark, data_dir))
    rows, _, mapping = parsed_workbooks(spark, bodies, books)
    mapping = materialize(mapping, run_folder(spark, "mapping"))
    skipped_workbooks(mapping, books).write.mode("append").parquet(f"{out}/skipped")
    kept, left_out = staged_workbook_lines(rows, mapping, books)
    left_out.write.mode("append").parquet(f"{out}/quarantine")
    return kept.select(
        "portal_id", F.col("source_table").alias("type"), "year",
        F.col("code").alias("ies_code"), F.col("name").alias("ies_name"),
        F.col("city").alias("sede_city"), "count",
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """portal_id, type, year, fetch_id, problem of validated workbooks that cannot be staged."""
    books, bodies = books_and_bodies(spark, data_dir, manifest_records(spark, data_dir))
    _, _, mapping = parsed_workbooks(spark, bodies, books, with_data=False)
    return skipped_workbooks(mapping, books)


def union_datasets(spark: SparkSession, data_dir: str, dataset_type: str = "matriculados") -> DataFrame:
    """All validated workbooks of one type stacked by normalized column name."""
    records = manifest_records(spark, data_dir).where(F.col("type") == dataset_type)
    books, bodies = books_and_bodies(spark, data_dir, records)
    rows, names, _ = parsed_workbooks(spark, bodies, books)
    return W.union_by_name(rows, names, books)


# ---------------------------------------------------------------------------
# Runs.


def zone_paths(spark: SparkSession, raw_zone: str | None, manifest_root: str | None) -> tuple[str, str]:
    base = run_folder(spark, "run")
    return raw_zone or f"{base}/raw", manifest_root or f"{base}/manifest"


def acquire(spark: SparkSession, data_dir: str, raw_zone: str, manifest_root: str,
            years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Phase 1 and 2: manifest written, validated bodies stored; returns the records."""
    records = manifest_records(spark, data_dir, years)
    MF.write_manifest(records, manifest_root)
    bodies = A.validated_bodies(records, file_responses(spark, data_dir))
    RZ.store_bodies(bodies, raw_zone).write.format("noop").mode("overwrite").save()
    return records


def build_from_zone(spark: SparkSession, records: DataFrame, raw_zone: str,
                    years: Iterable[int] = DEFAULT_YEARS, strict: bool = False,
                    out: str | None = None) -> DataFrame:
    """Phase 3 from manifest records and the raw zone: staging, facts, view.

    Only validated records are read; their files come from the raw zone by
    path.  Skipped workbooks and left-out lines are written under ``out``.
    Strict mode fails on any of them, or on an empty side, before writing a table.
    """
    out = out or run_folder(spark, "staging-run")
    books = materialize(
        records.where(F.col("status") == "validated").select(
            F.xxhash64("path").alias("fetch_id"), "portal_id", "type", "year", "path"),
        f"{out}/books",
    )
    sizes = books.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("fetch_id").alias("ids")).first()
    if sizes.ids != sizes.n:
        raise RuntimeError("two raw-zone paths share a 64-bit hash; rename the raw zone files")
    bodies = RZ.read_stored(books, raw_zone, sizes.n)
    rows, _, mapping = parsed_workbooks(spark, bodies, books)
    mapping = materialize(mapping, f"{out}/mapping")
    skipped = materialize(skipped_workbooks(mapping, books), f"{out}/skipped")
    kept, left_out = staged_workbook_lines(rows, mapping, books, years, books_rows=sizes.n)
    kept = materialize(kept, f"{out}/kept")
    left_out = materialize(left_out, f"{out}/quarantine")
    students = students_view(kept.where(F.col("source_table") == "matriculados"))
    teachers = teachers_view(kept.where(F.col("source_table") == "docentes"))
    if strict:
        problems = [f"{r.portal_id}/{r.type}_{r.year}: {r.problem}" for r in skipped.limit(20).collect()]
        problems += [f"{r.source_path}:{r.row_num} {r.reason}={r.value!r}" for r in left_out.limit(20).collect()]
        if problems:
            totals = f"{skipped.count()} workbooks in {out}/skipped, {left_out.count()} lines in {out}/quarantine"
            raise StrictRunError(f"strict run stopped before writing tables ({totals}), the first ones: " + "; ".join(problems))
        mart.assert_non_empty(students, teachers)
    return mart.store_refresh(students, teachers)


def run_pipeline(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS,
                 dry_run: bool = False, strict: bool = True, raw_zone: str | None = None,
                 manifest_root: str | None = None) -> DataFrame:
    """The whole job from portal pages to the mart.

    ``dry_run`` stops after the manifest and returns it, whatever the
    statuses.  ``strict`` fails, after writing the manifest and before any
    table write, when a request did not validate, a workbook cannot be
    staged, a line has an unreadable year or count, or a side is empty.
    Otherwise whatever fails is skipped and the mart is built from the rest.
    """
    raw_zone, manifest_root = zone_paths(spark, raw_zone, manifest_root)
    records = acquire(spark, data_dir, raw_zone, manifest_root, years)
    if dry_run:
        return MF.read_manifest(spark, manifest_root)
    if strict:
        names = [f"{r.portal_id}/{r.request} ({r.status})" for r in A.failed_requests(records).collect()]
        if names:
            raise StrictRunError("requests that did not validate: " + ", ".join(names))
    return build_from_zone(spark, records, raw_zone, years, strict=strict)


def run_validate_only(spark: SparkSession, data_dir: str, raw_zone: str | None = None,
                      manifest_root: str | None = None) -> DataFrame:
    """Discover, choose, fetch and validate every request; write the manifest and stop."""
    raw_zone, manifest_root = zone_paths(spark, raw_zone, manifest_root)
    acquire(spark, data_dir, raw_zone, manifest_root)
    return MF.read_manifest(spark, manifest_root)


def run_strict(spark: SparkSession, data_dir: str, raw_zone: str | None = None,
               manifest_root: str | None = None) -> DataFrame:
    """Strict run: fails naming every request that did not validate, after writing the manifest.

    When nothing fails it returns the (empty) list of failed requests after
    building the mart.
    """
    raw_zone, manifest_root = zone_paths(spark, raw_zone, manifest_root)
    run_pipeline(spark, data_dir, strict=True, raw_zone=raw_zone, manifest_root=manifest_root)
    return A.failed_requests(MF.read_manifest(spark, manifest_root))


def run_lenient(spark: SparkSession, data_dir: str, raw_zone: str | None = None,
                manifest_root: str | None = None) -> DataFrame:
    """Lenient run from portal pages to the mart, skipping whatever fails."""
    return run_pipeline(spark, data_dir, strict=False, raw_zone=raw_zone, manifest_root=manifest_root)


def run_chosen_years(spark: SparkSession, data_dir: str, years: Iterable[int] = (2025, 2022, 2023, 2022)) -> DataFrame:
    """Lenient run for a caller's own years, gaps and repeats allowed; every step uses the whole list once."""
    return run_pipeline(spark, data_dir, years=sorted(set(years)), strict=False)


def rerun_from_manifest(spark: SparkSession, data_dir: str, raw_zone: str | None = None,
                        manifest_root: str | None = None) -> DataFrame:
    """Acquire once, then build staging and the mart twice from the stored manifest and files only."""
    raw_zone, manifest_root = zone_paths(spark, raw_zone, manifest_root)
    acquire(spark, data_dir, raw_zone, manifest_root)
    for _ in range(2):
        facts = build_from_zone(spark, MF.read_manifest(spark, manifest_root), raw_zone)
    return facts


# ---------------------------------------------------------------------------
# Streaming.


def fetch_status_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Latest outcome per URL, computed by the streaming job over file_fetches."""
    from sheetmart.streaming.fetch_status import track_fetch_status

    out = out or run_folder(spark, "fetch-status")
    return track_fetch_status(spark, data_dir, "file_fetches.parquet", out, f"{out}/checkpoint")
