"""Dataset discovery on portal pages: from recorded page fetches to the URL
each dataset request downloads.

Steps, each a DataFrame -> DataFrame function:

* ``latest_pages``  - one page per portal: its latest fetch, html only on 200.
* ``page_anchors``  - every anchor with an href, in document order (Python
                      tokenizer in ``mapInPandas``, one page per call).
* ``workbook_links``- anchors whose href ends in ``.xlsx`` (any case).
* ``resolve_links`` - absolute URLs against the page URL (RFC 3986).
* ``link_map``      - one link per (portal, exact text): first place, last URL.
* ``request_grid``  - portal x dataset type x year, with the expected label.
* ``match_links``   - per request, the first link whose text contains the label.
* ``missing_links`` - why a request has no link, with the anchor that nearly was one.
* ``fallback_links``- per request, the catalog's backup URL.
* ``choose_urls``   - the discovered URL, else the backup.

Every aggregation is keyed by portal (pages, links) or request; per-portal
work is bounded by the size of that portal's page, and partial aggregation
runs before each shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sheetmart.functions.html import anchors
from sheetmart.functions.text import letters_and_digits, only_letters_and_digits
from sheetmart.session import broadcast_within, ship_package

#: Words before the year in the link text expected for each dataset type.
LABEL_WORDS = {"docentes": "Docentes", "matriculados": "Estudiantes Matriculados"}
DATASET_TYPES = tuple(LABEL_WORDS)
REQUEST_KEY = ["portal_id", "type", "year"]
ANCHOR_SCHEMA = "portal_id bigint, page_url string, pos int, text string, href string"


def latest_pages(pages: DataFrame) -> DataFrame:
    """portal_id, page_id, url, html of each portal's latest fetch.

    Latest is by fetched_at, ties to the larger page_id.  html is kept only
    when that fetch's status is 200; an earlier success does not count.  The
    winner is picked on narrow columns with partial aggregation; the page
    bodies are then read once through a join on page_id whose small side
    (one row per portal) is broadcast behind a size check, so no HTML is
    sorted or shuffled.
    """
    winners = pages.groupBy("portal_id").agg(F.max(F.struct("fetched_at", "page_id")).alias("m")).select(
        "portal_id", F.col("m.page_id").alias("page_id")
    )
    wide = pages.select("page_id", "url", "http_status", "html")
    return wide.join(broadcast_within(winners), "page_id").select(
        "portal_id", "page_id", "url", F.when(F.col("http_status") == 200, F.col("html")).alias("html")
    )


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"portal_id": [], "page_url": [], "pos": [], "text": [], "href": []}
        for portal_id, url, html in zip(batch["portal_id"], batch["url"], batch["html"]):
            for pos, (text, href) in enumerate(anchors(html), start=1):
                out["portal_id"].append(portal_id)
                out["page_url"].append(url)
                out["pos"].append(pos)
                out["text"].append(text)
                out["href"].append(href)
        if out["pos"]:
            yield pd.DataFrame(out).astype({"portal_id": "int64", "pos": "int32"})


def page_anchors(latest: DataFrame) -> DataFrame:
    """portal_id, page_url, pos, text, href for every anchor of every fetched page."""
    fetched = latest.where(F.col("html").isNotNull()).select("portal_id", "url", "html")
    ship_package(latest.sparkSession)
    return fetched.mapInPandas(_anchor_rows, ANCHOR_SCHEMA)


def workbook_links(anchor_rows: DataFrame) -> DataFrame:
    """Anchors whose href, lower-cased, ends with '.xlsx' (query strings excluded)."""
    return anchor_rows.where(F.lower("href").endswith(".xlsx"))


def _resolve(base: str | None, href: str | None) -> str | None:
    if href is None:
        return None
    if href.startswith("http") or base is None:
        return href
    try:
        return urljoin(base, href)
    except ValueError:  # a malformed href names no other address than itself
        return href


@pandas_udf(StringType())
def _resolve_udf(bases: pd.Series, hrefs: pd.Series) -> pd.Series:
    return pd.Series([_resolve(b, h) for b, h in zip(bases, hrefs)], index=hrefs.index, dtype=object)


def resolve_url(base: Column | str, href: Column | str) -> Column:
    """href made absolute against base; hrefs beginning with 'http' stay as they are."""
    b = F.col(base) if isinstance(base, str) else base
    h = F.col(href) if isinstance(href, str) else href
    ship_package()
    return F.when(h.startswith("http"), h).otherwise(_resolve_udf(b, h))


def resolve_links(links: DataFrame) -> DataFrame:
    """portal_id, pos, text, url."""
    return links.select("portal_id", "pos", "text", resolve_url("page_url", "href").alias("url"))


def link_map(resolved: DataFrame) -> DataFrame:
    """One row per (portal_id, text): the smallest pos and the url at the largest pos."""
    return resolved.groupBy("portal_id", "text").agg(
        F.min("pos").alias("pos"),
        F.max_by("url", "pos").alias("url"),
    )


def dataset_label(type_col: Column | str, year_col: Column | str) -> Column:
    """Expected link text of a dataset; an unknown type raises an error naming it."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    y = (F.col(year_col) if isinstance(year_col, str) else year_col).cast("string")
    return (
        F.when(t == "docentes", F.concat(F.lit(LABEL_WORDS["docentes"] + " "), y))
        .when(t == "matriculados", F.concat(F.lit(LABEL_WORDS["matriculados"] + " "), y))
        .otherwise(F.raise_error(F.concat(F.lit("unknown dataset type: "), F.coalesce(t, F.lit("NULL")))))
    )


def request_grid(portals: DataFrame, years: Iterable[int]) -> DataFrame:
    """portal_id, type, year, label for every distinct portal, both types, each year once.

    The fixed type-year grid is a literal array exploded per portal, so no
    join is planned.
    """
    wanted = sorted(set(int(y) for y in years))
    grid = F.array(*[F.struct(F.lit(t).alias("type"), F.lit(y).alias("year")) for t in DATASET_TYPES for y in wanted])
    return (
        portals.select("portal_id").distinct()
        .select("portal_id", F.explode(grid).alias("r"))
        .select("portal_id", "r.type", "r.year", dataset_label("r.type", "r.year").alias("label"))
    )


def match_links(requests: DataFrame, links: DataFrame, years: Iterable[int]) -> DataFrame:
    """portal_id, type, year, url, pos: the link with the smallest pos whose
    lower-cased text contains the lower-cased label; nulls when none does.

    Labels depend only on the dataset type and year, so every link tests the
    few labels of the run in one literal array (no join on portal), the hits
    are exploded and reduced per request with partial aggregation.  A portal
    with a huge page spreads over as many tasks as its links.
    """
    wanted = sorted(set(int(y) for y in years))
    ltext = F.lower("text")
    tests = [
        F.when(ltext.contains(F.lower(dataset_label(F.lit(t), F.lit(y)))),
               F.struct(F.lit(t).alias("type"), F.lit(y).alias("year")))
        for t in DATASET_TYPES for y in wanted
    ]
    hits = links.select("portal_id", "pos", "url", F.explode(F.filter(F.array(*tests), lambda x: x.isNotNull())).alias("r"))
    best = hits.groupBy("portal_id", "r.type", "r.year").agg(F.min(F.struct("pos", "url")).alias("m"))
    return requests.select(*REQUEST_KEY).join(best, REQUEST_KEY, "left").select(
        *REQUEST_KEY, F.col("m.url").alias("url"), F.col("m.pos").alias("pos")
    )


def missing_links(matched: DataFrame, latest: DataFrame, anchor_rows: DataFrame, years: Iterable[int]) -> DataFrame:
    """portal_id, type, year, cause, candidates, pos, text, href for every request without a link.

    A candidate is an anchor whose letters and digits contain those of the
    request's label, whatever its href; the first one on the page is shown.
    ``cause`` is 'no_page' when the portal's page failed, 'not_listed' without
    candidates, 'text' when only the wording kept the candidate from being
    used, 'href' when only the address did, and else 'both'.
    """
    wanted = sorted(set(int(y) for y in years))
    tests = [
        F.when(F.col("reduced").contains(letters_and_digits(f"{LABEL_WORDS[t]} {y}")), F.struct(F.lit(t).alias("type"), F.lit(y).alias("year")))
        for t in DATASET_TYPES for y in wanted
    ]
    near = anchor_rows.select("portal_id", "pos", "text", "href", only_letters_and_digits("text").alias("reduced"))
    near = near.select("portal_id", "pos", "text", "href", F.explode(F.filter(F.array(*tests), lambda x: x.isNotNull())).alias("r"))
    near = near.groupBy("portal_id", "r.type", "r.year").agg(F.count(F.lit(1)).alias("candidates"), F.min(F.struct("pos", "text", "href")).alias("m"))
    pages = latest.select("portal_id", F.col("html").isNull().alias("failed"))
    missing = matched.where(F.col("url").isNull()).select(*REQUEST_KEY).join(pages, "portal_id").join(near, REQUEST_KEY, "left")
    cause = (
        F.when(F.col("failed"), "no_page")
        .when(F.col("m").isNull(), "not_listed")
        .when(F.lower("m.href").endswith(".xlsx"), "text")
        .when(F.lower("m.text").contains(F.lower(dataset_label("type", "year"))), "href")
        .otherwise("both")
    )
    return missing.select(*REQUEST_KEY, cause.alias("cause"), F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "m.pos", "m.text", "m.href")


def fallback_links(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """portal_id, type, year, fallback_url: the smallest non-empty catalog URL
    with the same portal, year and exactly the same type."""
    backups = (
        catalog.where(F.col("url").isNotNull() & (F.col("url") != ""))
        .groupBy("portal_id", F.col("dataset_type").alias("type"), "year")
        .agg(F.min("url").alias("fallback_url"))
    )
    return requests.select(*REQUEST_KEY).join(backups, REQUEST_KEY, "left")


def choose_urls(matched: DataFrame, backups: DataFrame) -> DataFrame:
    """portal_id, type, year, url, source ('discovered', 'fallback' or null)."""
    j = matched.join(backups, REQUEST_KEY, "inner")
    url = F.coalesce("url", "fallback_url")
    source = (
        F.when(F.col("url").isNotNull(), F.lit("discovered"))
        .when(F.col("fallback_url").isNotNull(), F.lit("fallback"))
    )
    return j.select(*REQUEST_KEY, url.alias("url"), source.alias("source"), "fallback_url")
