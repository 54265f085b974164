"""Saved HTML pages as a table: one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Where a page is saved: venue, run and page number.
PAGE_PATH = r"/([0-9]+)/([0-9]+)/([0-9]+)\.html\z"


def scan_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read every page saved as ``venue_id/run_id/page_id.html`` under ``folder``.

    Columns as the stored pages: page_id, run_id, venue_id, url (the file's location),
    fetched_at (unknown, so NULL) and html, an empty text for an empty file. Bytes that
    are no UTF-8 become replacement characters. Other files are ignored. A folder
    without any such page raises an error, as a wrong path does.

    Spark's file tables leave out empty files, which are pages that failed to save and
    have to be reported. So the files are read with ``binaryFiles``; it deals them to tasks by size in the same way.
    """
    files = spark.sparkContext.binaryFiles(f"{folder}/*/*/*.html")
    texts = files.map(lambda file: (file[0], file[1].decode("utf-8", "replace")))
    pages = spark.createDataFrame(texts, "url string, html string", verifySchema=False)
    venue, run, page = (F.regexp_extract("url", PAGE_PATH, n).try_cast("long") for n in (1, 2, 3))
    return pages.select(page.alias("page_id"), run.alias("run_id"), venue.alias("venue_id"), "url",
                        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), "html").where("page_id is not null")
