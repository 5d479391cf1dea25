"""Acquisition: responses to workbook URLs, validation and the manifest.

The recorded responses (``file_fetches``) carry the bodies, the one wide
column of the pipeline.  Winners are picked on narrow columns (url,
fetched_at, fetch_id) with partial aggregation; bodies are then touched once,
through a join on fetch_id whose small side (one row per wanted URL) is
broadcast behind a size check, so the wide side is never shuffled.

Statuses of a manifest record, first that applies:
missing, download_error, empty_file, invalid_format, validated.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from sheetmart.functions.workbook import is_workbook
from sheetmart.operators.links import REQUEST_KEY
from sheetmart.session import broadcast_within, ship_package

STATUSES = ("missing", "download_error", "empty_file", "invalid_format", "validated")


@pandas_udf(BooleanType())
def _is_workbook_udf(bodies: pd.Series) -> pd.Series:
    return pd.Series([is_workbook(b) for b in bodies], index=bodies.index, dtype=bool)


def workbook_check(body: Column | str) -> Column:
    """True when the body is a ZIP package whose workbook part lists a sheet."""
    b = F.col(body) if isinstance(body, str) else body
    ship_package()
    return F.when(b.isNull() | (F.octet_length(b) == 0), F.lit(False)).otherwise(_is_workbook_udf(b))


def validate_bodies(fetches: DataFrame) -> DataFrame:
    """fetch_id, size, is_valid for every response with a body."""
    with_body = fetches.where(F.col("body").isNotNull())
    return with_body.select(
        "fetch_id",
        F.octet_length("body").cast("bigint").alias("size"),
        workbook_check("body").alias("is_valid"),
    )


def latest_responses(fetches: DataFrame, urls: DataFrame, max_urls: int | None = None) -> DataFrame:
    """url, fetch_id of the latest response to each wanted URL (ties to the larger fetch_id).

    URLs never fetched have no row.  ``max_urls``, when known, bounds the
    number of wanted URLs so the broadcast needs no count of its own.
    """
    wanted = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return (
        fetches.select("url", "fetched_at", "fetch_id")
        .join(broadcast_within(wanted, rows=max_urls), "url", "left_semi")
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("m"))
        .select("url", F.col("m.fetch_id").alias("fetch_id"))
    )


def outcome_status(ok: Column, size: Column, valid: Column) -> Column:
    return (
        F.when(~F.coalesce(ok, F.lit(False)), F.lit("download_error"))
        .when(size == 0, F.lit("empty_file"))
        .when(~valid, F.lit("invalid_format"))
        .otherwise(F.lit("validated"))
    )


def url_outcomes(fetches: DataFrame, urls: DataFrame, max_urls: int | None = None) -> DataFrame:
    """One row per wanted URL: fetch_id (null when never fetched), ok, size, is_valid, status.

    ok: a response exists with status 200-299 and a body (empty bodies are ok).
    Bodies are read once, only for the winning responses.  ``max_urls``
    (an upper bound on the wanted URLs, hence on the winners) lets both
    broadcasts skip a count that would compute their input twice.
    """
    latest = latest_responses(fetches, urls, max_urls)
    responses = (
        fetches.select("fetch_id", "http_status", "body")
        .join(broadcast_within(latest, rows=max_urls), "fetch_id", "inner")
        .select(
            "url", "fetch_id",
            (F.col("http_status").between(200, 299) & F.col("body").isNotNull()).alias("ok"),
            F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("body_size"),
            workbook_check("body").alias("is_valid"),
        )
    )
    wanted = urls.select("url").where(F.col("url").isNotNull()).distinct()
    j = wanted.join(responses, "url", "left")
    ok = F.coalesce("ok", F.lit(False))
    return j.select(
        "url", "fetch_id", ok.alias("ok"),
        F.when(ok, F.col("body_size")).otherwise(F.lit(0)).cast("bigint").alias("size"),
        F.coalesce("is_valid", F.lit(False)).alias("is_valid"),
        outcome_status(ok, F.col("body_size"), F.coalesce("is_valid", F.lit(False))).alias("status"),
    )


def dest_path(portal_id: Column, type_: Column, year: Column) -> Column:
    """'{portal_id}/{type}_{year}.xlsx', relative to the raw zone."""
    return F.concat(portal_id.cast("string"), F.lit("/"), type_, F.lit("_"), year.cast("string"), F.lit(".xlsx"))


def fetch_files(chosen: DataFrame, outcomes: DataFrame) -> DataFrame:
    """portal_id, type, year, url, fetch_id, dest, ok for every request with a url."""
    j = chosen.where(F.col("url").isNotNull()).join(outcomes, "url", "left")
    return j.select(
        *REQUEST_KEY, "url", "fetch_id",
        dest_path(F.col("portal_id"), F.col("type"), F.col("year")).alias("dest"),
        F.coalesce("ok", F.lit(False)).alias("ok"),
    )


def _record(url: Column, o: str) -> list[Column]:
    """url, status, size, fetch_id of a request's attempt with outcome struct ``o``."""
    status = F.when(url.isNull(), F.lit("missing")).otherwise(F.col(f"{o}.status"))
    size = F.when(status.isin("invalid_format", "validated"), F.col(f"{o}.size")).otherwise(F.lit(0))
    return [status, size.cast("bigint"), F.col(f"{o}.fetch_id")]


def manifest_records(chosen: DataFrame, outcomes: DataFrame, retry: bool = True) -> DataFrame:
    """One record per request: portal_id, type, year, url, status, path, size, fetch_id.

    ``retry=False`` is the single pass.  With ``retry`` a discovered URL whose
    outcome is download_error, empty_file or invalid_format is tried again from
    a different backup URL, which replaces it only when it validates.
    """
    o = outcomes.select("url", F.struct("fetch_id", "size", "status").alias("o"))
    first = o.select(F.col("url").alias("u1"), F.col("o").alias("o1"))
    second = o.select(F.col("url").alias("u2"), F.col("o").alias("o2"))
    j = chosen.join(first, F.col("url") == F.col("u1"), "left")
    s1, z1, f1 = _record(F.col("url"), "o1")
    if retry:
        j = j.join(second, F.col("fallback_url") == F.col("u2"), "left")
        use_second = (
            (F.col("source") == "discovered")
            & s1.isin("download_error", "empty_file", "invalid_format")
            & F.col("fallback_url").isNotNull()
            & (F.col("fallback_url") != F.col("url"))
            & (F.col("o2.status") == "validated")
        )
        url = F.when(use_second, F.col("fallback_url")).otherwise(F.col("url"))
        status = F.when(use_second, F.lit("validated")).otherwise(s1)
        size = F.when(use_second, F.col("o2.size")).otherwise(z1).cast("bigint")
        fetch_id = F.when(use_second, F.col("o2.fetch_id")).otherwise(f1)
    else:
        url, status, size, fetch_id = F.col("url"), s1, z1, f1
    path = F.when(status == "validated", dest_path(F.col("portal_id"), F.col("type"), F.col("year")))
    return j.select(
        *REQUEST_KEY, url.alias("url"), status.alias("status"), path.alias("path"),
        size.alias("size"), fetch_id.alias("fetch_id"),
    )


def failed_requests(records: DataFrame) -> DataFrame:
    """portal_id, request ('{type}_{year}'), status of every record not validated."""
    bad = records.where(F.col("status").isNull() | (F.col("status") != "validated"))
    return bad.select(
        "portal_id", F.concat("type", F.lit("_"), F.col("year").cast("string")).alias("request"), "status"
    )


def route_validated(records: DataFrame) -> DataFrame:
    """portal_id, type, year, path, side for validated records."""
    side = F.when(F.col("type") == "matriculados", F.lit("students")).when(F.col("type") == "docentes", F.lit("teachers"))
    return records.where(F.col("status") == "validated").select(*REQUEST_KEY, "path", side.alias("side"))


def manifest_summary(records: DataFrame) -> DataFrame:
    """type, year, status, requests, bytes."""
    return records.groupBy("type", "year", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").cast("bigint").alias("bytes")
    )


def validated_bodies(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """portal_id, type, year, fetch_id, dest, body of validated records."""
    v = records.where(F.col("status") == "validated").select(*REQUEST_KEY, "fetch_id", F.col("path").alias("dest"))
    return fetches.select("fetch_id", "body").join(broadcast_within(v), "fetch_id", "inner")
