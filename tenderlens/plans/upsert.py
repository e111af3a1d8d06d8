"""Incremental upserts that keep the contract table equal to a full merge of all lot files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.operators.bronze import cast_lot_columns
from tenderlens.operators.changes import apply_delta
from tenderlens.operators.contracts import (
    merge_contracts,
    merge_into,
    tracked_schema,
    versions,
)
from tenderlens.operators.deltas import get_latest_delta
from tenderlens.schema import LOT_FIELDS
from tenderlens.sinks.json_log import JsonLog
from tenderlens.sinks.keyed_table import KeyedTable
from tenderlens.storage.folders import Folder
from tenderlens.storage.workspace import materialize, scratch, materialize_lookup


def upsert_newest_delta(lots: DataFrame, root: Folder) -> DataFrame:
    """Merge any other pending files, then apply the latest delta and return its changes.

    Each applied file is logged with its row count, so a file that has grown is merged again.
    The merge is idempotent, so this is safe, as is a failure between the upsert and the log write.
    """
    table = KeyedTable(root, "cig", tracked_schema(LOT_FIELDS))
    applied_log = JsonLog(root / "applied", "src string, count bigint")
    with scratch(root.spark):
        row_counts = materialize(lots.groupBy("src").count())
        in_delta = F.col("src").eqNullSafe(get_latest_delta(row_counts))
        pending_files = materialize_lookup(
            row_counts.filter(~in_delta).subtract(applied_log.read())
        )
        if not pending_files.isEmpty():
            pending_lots = cast_lot_columns(
                lots.join(pending_files, "src", "left_semi")
            )
            table.upsert(merge_into(table.read(versions(pending_lots)), pending_lots))
        delta = cast_lot_columns(lots.filter(in_delta))
        changes = table.upsert(
            apply_delta(table.read(versions(delta)), merge_contracts(delta))
        )
        applied_log.catch_up(row_counts)
    return changes
