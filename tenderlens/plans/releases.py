"""Immutable, versioned releases of the gold tables."""

import json
import logging
import re
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.measures import total
from tenderlens.operators.reshape import union_all
from tenderlens.plans.rebuild import build
from tenderlens.schema import CONTRACT_SCHEMA, TABLES
from tenderlens.sinks.gold_tables import GOLD_TABLES, read_gold
from tenderlens.sinks.layouts import JSON_LINES, PARQUET
from tenderlens.sources.tables import empty_table
from tenderlens.storage.folders import Folder

log = logging.getLogger(__name__)

_VERSION = re.compile(r"v0\.([0-9]+)\.0")


class Releases:
    """Manages releases (`public/v0.1.0`, `public/v0.2.0`, ...) and their builds under `internal`.

    Only `public` is meant to be served. Each version is published atomically.
    """

    def __init__(self, root: Folder):
        self.public = root / "public"
        self._internal = root / "internal"

    def versions(self) -> list[str]:
        """Return the published versions, oldest first."""
        return sorted(
            filter(_VERSION.fullmatch, self.public.names()), key=_parse_minor_version
        )

    def publish(
        self, manifest: DataFrame, files: DataFrame, region_codes: DataFrame
    ) -> str | None:
        """Build and publish the next version, or return None if the manifest is unchanged."""
        latest = next(reversed(self.versions()), None)
        if latest and not self._differs(manifest, latest):
            log.info(
                "the manifest has not changed since %s; nothing to publish", latest
            )
            return None
        version = f"v0.{_parse_minor_version(latest) + 1 if latest else 1}.0"
        build_name = f"{version}-{uuid4().hex}"
        with self.public.publish(version) as staging, self._internal.publish(
            build_name
        ) as internal:
            pinned_manifest = JSON_LINES.store(manifest, staging / "manifest")
            build(
                pinned_manifest,
                files,
                region_codes,
                internal,
                staging,
                released=self._contracts(latest),
            )
            metadata = {"version": version, "previous": latest, "build": build_name}
            staging.write_text("release.json", json.dumps(metadata, indent=2) + "\n")
        log.info("published %s", version)
        return version

    def inventory(self) -> DataFrame:
        """Return row counts and euro totals per version and table, read from published files."""
        counts = [
            self._count(version, name)
            for version in self.versions()
            for name in GOLD_TABLES
        ]
        return union_all(*counts)

    def _count(self, version: str, name: str) -> DataFrame:
        amount_col = GOLD_TABLES[name].euros
        return read_gold(self.public / version, name).agg(
            F.lit(version).alias("version"),
            F.lit(name).alias("artifact"),
            F.count("*").alias("n_rows"),
            (total(amount_col) if amount_col else F.lit(None)).alias("euros"),
        )

    def _differs(self, manifest: DataFrame, version: str) -> bool:
        released = JSON_LINES.read(
            self.public / version / "manifest", TABLES["manifest_lines"]
        )
        current = manifest.select(released.columns)
        return not (
            current.subtract(released).isEmpty()
            and released.subtract(current).isEmpty()
        )

    def _contracts(self, version: str | None) -> DataFrame:
        if version is None:
            return empty_table(self.public.spark, CONTRACT_SCHEMA)
        build_name = json.loads((self.public / version).read_text("release.json"))[
            "build"
        ]
        return PARQUET.read(
            self._internal / build_name / "silver" / "contracts", CONTRACT_SCHEMA
        )


def _parse_minor_version(version: str) -> int:
    return int(_VERSION.fullmatch(version)[1])
