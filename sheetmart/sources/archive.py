"""The archive of downloaded bodies: equal contents are stored once, under their digest.

One pass over the responses hashes each body, checks whether it is a workbook and
stores it unless its digest is already there.  The tasks that read a body also
write it, so no body is ever shuffled.  What later steps need to know of a
response (digest, size, whether it is a workbook) goes to a narrow catalogue.
Running again, or receiving known contents again, stores no further body.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.functions.workbook import is_workbook
from sheetmart.session import BROADCAST_BYTES, hadoop_path, materialize, run_folder, ship_package
from sheetmart.sources.rawzone import _filesystem, qualified, read_stored

CATALOGUE = "fetch_id bigint, digest string, size bigint, is_workbook boolean"


def stored_path(digest: Column) -> Column:
    """Path of a body below the archive's ``bodies`` folder."""
    return F.concat(F.substring(digest, 1, 2), F.lit("/"), digest)


def _store_once(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _filesystem(root)
        known: dict[str, bool] = {}
        for batch in batches:
            rows = []
            for fetch_id, body in zip(batch["fetch_id"], batch["body"]):
                digest = hashlib.sha256(body).hexdigest()
                if digest not in known:
                    known[digest] = is_workbook(body)
                    folder = f"{base.rstrip('/')}/{digest[:2]}"
                    if filesystem.get_file_info(f"{folder}/{digest}").type == pafs.FileType.NotFound:
                        filesystem.create_dir(folder, recursive=True)
                        temp = f"{folder}/.{uuid.uuid4().hex}.part"
                        with filesystem.open_output_stream(temp) as out:
                            out.write(bytes(body))
                        filesystem.move(temp, f"{folder}/{digest}")
                rows.append((fetch_id, digest, len(body), known[digest]))
            yield pd.DataFrame(rows, columns=["fetch_id", "digest", "size", "is_workbook"])

    return run


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    """fetch_id, digest, size and is_workbook of every archived response."""
    filesystem, path = hadoop_path(spark, f"{root}/catalogue")
    if not filesystem.exists(path):
        return spark.createDataFrame([], CATALOGUE)
    return spark.read.schema(CATALOGUE).parquet(f"{root}/catalogue")


def archive(responses: DataFrame, root: str) -> DataFrame:
    """Archive every successful response that has a body, workbook or not, and return the catalogue.

    ``responses`` gives fetch_id, http_status and body.  Responses already in the
    catalogue are not read again, unless they are too few to matter among the new ones.
    """
    spark = responses.sparkSession
    ship_package(spark)
    received = responses.where(F.col("http_status").between(200, 299) & F.col("body").isNotNull())
    known = catalogue(spark, root).select("fetch_id")
    new = materialize(received.select("fetch_id").join(known, "fetch_id", "left_anti"), run_folder(spark, "new-responses"))
    count = new.count()
    if count:
        if count * 16 <= BROADCAST_BYTES:
            received = received.join(F.broadcast(new), "fetch_id", "left_semi")
        stored = received.select("fetch_id", "body").mapInPandas(_store_once(qualified(spark, f"{root}/bodies")), CATALOGUE)
        stored = materialize(stored, run_folder(spark, "archived"))
        stored.join(known, "fetch_id", "left_anti").write.mode("append").parquet(f"{root}/catalogue")
    return catalogue(spark, root)


def archived_bodies(spark: SparkSession, root: str, wanted: DataFrame, count: int) -> DataFrame:
    """fetch_id and body, byte for byte, of the ``count`` rows of ``wanted`` (fetch_id, digest)."""
    return read_stored(wanted.select("fetch_id", stored_path(F.col("digest")).alias("path")), f"{root}/bodies", count)
