"""The only step that accesses the network. Downstream steps read the responses it stores."""

from collections.abc import Mapping, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators import catalog
from tenderlens.sources import portal
from tenderlens.sources.tables import table_folder
from tenderlens.storage.workspace import materialize, scratch


def fetch(
    files: DataFrame,
    data_dir: str,
    catalog_url: str,
    datasets: Sequence[str],
    extra_urls: Sequence[str] = (),
    headers: Mapping[str, str] = portal.DEFAULT_HEADERS,
) -> None:
    """Query the catalog for `datasets` and download the resources missing from the lake.

    Responses are appended to `catalog_replies` and `downloads`. `extra_urls` are always downloaded,
    e.g. months to backfill or snapshots that may have been republished. Resource URLs whose scheme
    differs from that of `catalog_url` are skipped.
    """
    spark = files.sparkSession
    with scratch(spark):
        replies = materialize(
            portal.fetch_catalog(spark, catalog_url, datasets, headers)
        )
        replies.write.mode("append").parquet(
            table_folder(spark, data_dir, "catalog_replies").path
        )
        urls = (
            catalog.pending(catalog.resources(replies), files)
            .select("url")
            .filter(F.col("url").startswith(f"{urlsplit(catalog_url).scheme}:"))
            .union(spark.createDataFrame([(url,) for url in extra_urls], "url string"))
            .distinct()
        )
        downloads = portal.download(urls, headers)
        downloads.write.mode("append").parquet(
            table_folder(spark, data_dir, "downloads").path
        )
