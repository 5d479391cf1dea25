"""The history of every dataset request: in which periods it was missing, failing or validated.

A request's status changes only when its portal's page is fetched again or a
response arrives for one of its URLs.  Each page version therefore gives the
request's URLs for the time until the next one, and the responses to those URLs
give the moments in between; the latest outcome as of each moment decides the
status, by the same rules as in a manifest.  Moments that leave the status as it
was are merged into one period.  Only ids, URLs and times are joined and sorted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmart.operators import acquire as A
from sheetmart.operators import links as K
from sheetmart.operators.lines import DEFAULT_YEARS
from sheetmart.plans import acquisition
from sheetmart.session import materialize, run_folder
from sheetmart.sources import tables as T

HISTORY_TABLE = "acquisition.manifest_history"


def page_versions(pages: DataFrame) -> DataFrame:
    """portal_id, page_id, since, until: which page fetch was a portal's latest, and when."""
    latest = pages.groupBy("portal_id", F.col("fetched_at").alias("since")).agg(F.max("page_id").alias("page_id"))
    until = F.lead("since").over(Window.partitionBy("portal_id").orderBy("since"))
    return latest.select("portal_id", "page_id", "since", until.alias("until"))


def chosen_by_version(pages: DataFrame, versions: DataFrame, catalog: DataFrame, years: Iterable[int]) -> DataFrame:
    """URLs of every request for each page version, found as for a portal that had no other page."""
    own = versions.select(F.col("portal_id").alias("_portal"), "page_id")
    alone = pages.join(own.select("page_id"), "page_id", "left_semi").withColumn("portal_id", F.col("page_id"))
    requests = K.request_grid(alone, years)
    links = K.link_map(K.resolve_links(K.workbook_links(K.page_anchors(K.latest_pages(alone)))))
    backups = catalog.join(own, F.col("portal_id") == F.col("_portal")).select(F.col("page_id").alias("portal_id"), "dataset_type", "year", "url")
    chosen = K.choose_urls(K.match_links(requests, links, years), K.fallback_links(requests, backups))
    return chosen.withColumnRenamed("portal_id", "page_id").join(versions, "page_id")


def url_history(responses: DataFrame) -> DataFrame:
    """url, fetched_at, status: the outcome of every response, the last of those with equal times."""
    ok = F.col("http_status").between(200, 299) & F.col("body").isNotNull()
    status = A.outcome_status(ok, F.octet_length("body"), A.workbook_check("body"))
    outcomes = responses.where(F.col("url").isNotNull()).select("url", "fetched_at", "fetch_id", status.alias("status"))
    return outcomes.groupBy("url", "fetched_at").agg(F.max_by("status", "fetch_id").alias("status"))


def _moments(chosen: DataFrame, outcomes: DataFrame, url: str, name: str) -> DataFrame:
    """The outcomes of one of each request's URLs while a page version held; earlier ones count from its start."""
    found = chosen.select(*_VERSION, F.col(url).alias("url")).join(outcomes, "url").where(F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    found = found.withColumn("moment", F.greatest("since", "fetched_at"))
    latest = found.groupBy(*_VERSION, "moment").agg(F.max_by("status", "fetched_at").alias(name))
    other = "second" if name == "first" else "first"
    return latest.withColumn(other, F.lit(None).cast("string"))


_VERSION = [*K.REQUEST_KEY, "since", "until"]


def request_periods(chosen: DataFrame, outcomes: DataFrame) -> DataFrame:
    """portal_id, type, year, status, valid_from, valid_to: the longest periods with one status."""
    start = chosen.select(*_VERSION, F.col("since").alias("moment"), *[F.lit(None).cast("string").alias(n) for n in ("first", "second")])
    events = start.unionByName(_moments(chosen, outcomes, "url", "first"))
    events = events.unionByName(_moments(chosen.where("source = 'discovered' AND fallback_url <> url"), outcomes, "fallback_url", "second"))
    moments = events.groupBy(*_VERSION, "moment").agg(F.max("first").alias("first"), F.max("second").alias("second"))

    so_far = Window.partitionBy(*K.REQUEST_KEY, "since").orderBy("moment")
    first, second = (F.last(n, ignorenulls=True).over(so_far) for n in ("first", "second"))
    moments = moments.select(*K.REQUEST_KEY, "since", "moment", first.alias("first"), second.alias("second"))
    asked = chosen.select(*K.REQUEST_KEY, "since", F.col("url").isNotNull().alias("has_url"))
    known = F.coalesce("first", F.lit("download_error"))
    status = F.when(~F.col("has_url"), "missing").when(F.col("second") == "validated", "validated").otherwise(known)
    statuses = moments.join(asked, [*K.REQUEST_KEY, "since"]).select(*K.REQUEST_KEY, "moment", status.alias("status"))

    in_time = Window.partitionBy(*K.REQUEST_KEY).orderBy("moment")
    begins = statuses.withColumn("before", F.lag("status").over(in_time)).where(~F.col("status").eqNullSafe(F.col("before")))
    return begins.select(*K.REQUEST_KEY, "status", F.col("moment").alias("valid_from"), F.lead("moment").over(in_time).alias("valid_to"))


def status_at(history: DataFrame, moment: Column) -> DataFrame:
    """portal_id, type, year, status of every request that existed at a moment."""
    held = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (moment < F.col("valid_to")))
    return history.where(held).select(*K.REQUEST_KEY, "status")


def manifest_history(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS, warehouse: str | None = None) -> DataFrame:
    """Every request's periods of one status, stored as a table; the last period of each is open."""
    pages = acquisition.portal_pages(spark, data_dir)
    versions = materialize(page_versions(pages), run_folder(spark, "page-versions"))
    chosen = chosen_by_version(pages, versions, acquisition.fallback_catalog(spark, data_dir), years)
    chosen = materialize(chosen, run_folder(spark, "chosen"))
    outcomes = materialize(url_history(acquisition.file_responses(spark, data_dir)), run_folder(spark, "url-history"))
    T.overwrite_table(request_periods(chosen, outcomes), HISTORY_TABLE, warehouse=warehouse)
    return spark.table(HISTORY_TABLE)
