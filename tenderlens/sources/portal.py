"""Fetch portal data in the schemas of the `catalog_replies` and `downloads` tables."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenderlens.schema import TABLES

DEFAULT_HEADERS = {"User-Agent": "tenderlens", "Accept": "*/*"}
TIMEOUT_SECONDS = 120


def download(
    urls_df: DataFrame,
    headers: Mapping[str, str] = DEFAULT_HEADERS,
    max_connections: int = 4,
) -> DataFrame:
    """Download each `url` using at most `max_connections` concurrent tasks.

    Every response becomes a row, including HTTP errors, because only the content shows whether it
    is usable. A connection error fails the task, which Spark then retries. Every action on the
    result repeats the requests, so write it only once.
    """
    schema = to_arrow_schema(StructType.fromDDL(TABLES["downloads"]))

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            try:
                response = urlopen(
                    Request(url, headers=dict(headers)), timeout=TIMEOUT_SECONDS
                )
            except HTTPError as error:
                response = error
            with response:
                row = {
                    "url": url,
                    "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                    "last_modified": response.headers.get("Last-Modified"),
                    "content_type": response.headers.get("Content-Type"),
                    "content": response.read(),
                }
            yield pa.RecordBatch.from_pylist([row], schema)

    return (
        urls_df.select("url")
        .repartition(max_connections)
        .mapInArrow(fetch, TABLES["downloads"])
    )


def fetch_catalog(
    spark: SparkSession,
    catalog_url: str,
    datasets: Sequence[str],
    headers: Mapping[str, str] = DEFAULT_HEADERS,
) -> DataFrame:
    """Fetch the catalog response for each dataset by appending its name to `catalog_url`."""
    urls_df = spark.createDataFrame(
        [(catalog_url + dataset,) for dataset in datasets], "url string"
    )
    return download(urls_df, headers).select(
        F.substr(F.col("url"), F.lit(len(catalog_url) + 1)).alias("dataset"),
        "fetched_at",
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )
