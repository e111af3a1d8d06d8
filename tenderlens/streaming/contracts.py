"""Incremental updates to contracts and derived tables from a stream of lot rows.

Corrections can arrive twenty years late, so late rows are never dropped and state never expires.
Per-lot state is therefore persisted in a table rather than in the executors' state store.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens import schema
from tenderlens.functions.lots import get_authority_id, is_direct_award
from tenderlens.functions.measures import total
from tenderlens.functions.values import is_cig
from tenderlens.operators.bronze import cast_lot_columns
from tenderlens.operators.contracts import (
    select_merge_columns,
    merge_into,
    tracked_schema,
    versions,
)
from tenderlens.sinks.keyed_table import KeyedTable
from tenderlens.sinks.layouts import PARQUET
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions
from tenderlens.storage.workspace import materialize
from tenderlens.streaming.runner import run_available_now

TOTALS_SCHEMA = "authority_id string, pub_year int, lots bigint, direct_lots bigint, euros decimal(28,2)"


def upsert_contracts(
    lots: DataFrame, root: Folder, fields: Collection[str] = schema.LOT_FIELDS
) -> DataFrame:
    """Upsert incoming lot rows into the contracts table and return the table."""
    table = KeyedTable(root / "contracts", "cig", tracked_schema(fields))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze_df = cast_lot_columns(batch_df)
        table.upsert(
            merge_into(table.read(versions(bronze_df), before=batch_id), bronze_df),
            batch_id,
        )

    run_available_now(select_merge_columns(lots, fields), root, upsert_batch)
    return table.read()


def maintain_authority_totals(lots: DataFrame, root: Folder) -> DataFrame:
    """Incrementally update and return the totals per authority and year.

    Each batch retracts its lots' previous contributions and adds their new ones. Lots outside
    the batch are not re-aggregated.
    """
    fields = (schema.AUTHORITY_CODE, schema.YEAR, schema.PROCEDURE, schema.AMOUNT)
    table = KeyedTable(root / "contracts", "cig", tracked_schema(fields))
    totals_versions = Versions(root / "totals")

    def read_latest_totals() -> DataFrame:
        return PARQUET.read_all(
            root.spark, totals_versions.folders()[-1:], TOTALS_SCHEMA
        )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in totals_versions:
            return
        bronze_df = cast_lot_columns(batch_df)
        previous_df = materialize(table.read(versions(bronze_df), before=batch_id))
        updated_df = table.upsert(merge_into(previous_df, bronze_df), batch_id)
        contributions_df = (
            read_latest_totals()
            .union(_signed_contributions(updated_df, 1))
            .union(_signed_contributions(previous_df, -1))
        )
        totals_df = contributions_df.groupBy("authority_id", "pub_year").agg(
            F.sum("lots").alias("lots"),
            F.sum("direct_lots").alias("direct_lots"),
            total("euros").alias("euros"),
        )
        with totals_versions.commit(batch_id) as staging_dir:
            PARQUET.write(totals_df.filter(F.col("lots") > 0), staging_dir)

    run_available_now(select_merge_columns(lots, fields), root, update_totals)
    return read_latest_totals()


def match_winners(lots: DataFrame, winners: DataFrame, root: Folder) -> DataFrame:
    """Update each lot's match status as rows arrive on either stream.

    Returns the lots that have a winner row or are awarded.
    """
    fields = [schema.OUTCOME]
    table_schema = f"{tracked_schema(fields)}, winner_rows bigint, status string"
    table = KeyedTable(root / "matches", "cig", table_schema)
    outcome = F.col(schema.OUTCOME)
    is_winner = F.col("is_winner")
    status = (
        F.when(
            F.col("winner_rows") == 0, F.when(outcome == schema.AWARDED, "no_winner")
        )
        .when(F.col("last_src").isNull(), "no_lot")
        .when(outcome.isNull(), "no_outcome")
        .when(outcome == schema.AWARDED, "awarded")
        .otherwise("other_outcome")
    )

    def update_matches(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = materialize(cast_lot_columns(batch_df).filter(is_cig(F.col("cig"))))
        previous_df = materialize(table.read(valid_df, before=batch_id))
        contracts_df = merge_into(
            previous_df.dropna(subset="last_src"), valid_df.filter(~is_winner)
        )
        new_winners_df = valid_df.filter(is_winner).select(
            "cig", F.lit(1).alias("winner_rows")
        )
        winner_counts_df = (
            new_winners_df.union(previous_df.select("cig", "winner_rows"))
            .groupBy("cig")
            .agg(F.sum("winner_rows").alias("winner_rows"))
        )
        updated_df = contracts_df.join(winner_counts_df, "cig", "full").fillna(
            {"winner_rows": 0}
        )
        table.upsert(updated_df.withColumn("status", status), batch_id)

    lot_rows = select_merge_columns(lots, fields).withColumn("is_winner", F.lit(False))
    winner_rows = winners.select("cig", F.lit(True).alias("is_winner"))
    run_available_now(
        lot_rows.unionByName(winner_rows, allowMissingColumns=True),
        root,
        update_matches,
    )
    return (
        table.read()
        .dropna(subset="status")
        .select("cig", "winner_rows", outcome, "status")
    )


def _signed_contributions(contracts_df: DataFrame, sign: int) -> DataFrame:
    return contracts_df.select(
        get_authority_id(),
        schema.YEAR,
        F.lit(sign),
        is_direct_award().cast("int") * sign,
        (F.col(schema.AMOUNT) * sign).cast("decimal(28,2)"),
    ).dropna(subset="authority_id")
