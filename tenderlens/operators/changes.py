"""Upsert contracts from delta files and build changelogs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.files import file_order, is_delta
from tenderlens.functions.text import clean
from tenderlens.operators.bronze import cast_lot_columns
from tenderlens.operators.contracts import get_lot_fields, merge_contracts
from tenderlens.schema import AMOUNT
from tenderlens.storage.workspace import materialize_lookup


def apply_delta(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute upserts from a newer file's contracts. Nulls never overwrite stored values.

    Returns one row per incoming contract with its `action` and counts of updated (`fields_set`)
    and retained (`fields_kept`) fields. Also updates the stored `origins` (see `merge_into`).
    """
    fields = get_lot_fields(incoming)
    is_set = [
        f"new.{name} IS NOT NULL AND NOT (new.{name} <=> old.{name})" for name in fields
    ]
    is_kept = [f"new.{name} IS NULL AND old.{name} IS NOT NULL" for name in fields]
    origins = [
        f"nvl2(new.{name}, file_order, old.origins.{name}) AS {name}" for name in fields
    ]
    merged = (
        incoming.withColumn("file_order", file_order(F.col("last_src")))
        .alias("new")
        .join(stored.alias("old"), "cig", "left")
        .selectExpr(
            "cig",
            *[f"{_coalesce_sql(name)} AS {name}" for name in fields],
            "new.last_src",
            f"struct({', '.join(origins)}) AS origins",
            "old.last_src IS NULL AS is_new",
            f"{_count_true(is_set)} AS fields_set",
            f"{_count_true(is_kept)} AS fields_kept",
        )
    )
    action = F.when(F.col("is_new"), "inserted").when(
        F.col("fields_set") > 0, "updated"
    )
    return merged.withColumn("action", action.otherwise("unchanged")).drop("is_new")


def build_changelog(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the contracts added, removed or changed between two contract tables."""
    return _diff_contracts(new, old, "full", lambda name: f"new.{name}")


def build_delta_changelog(lots: DataFrame, first_delta: str) -> DataFrame:
    """Build the changelog for deltas from `first_delta` onwards, given raw lot rows.

    Only lots in those deltas can change, and the deltas sort after all other files. So only the
    affected lots are merged, each row once, and non-null delta values override earlier ones.
    """
    src = F.col("src")
    join_key = clean(F.col("cig")).alias("touched")
    is_recent = is_delta(src) & (src >= first_delta)
    affected_keys = materialize_lookup(
        lots.filter(is_recent).select(join_key).distinct()
    )
    baseline = (
        lots.filter(~is_recent)
        .select("*", join_key)
        .join(affected_keys, "touched", "left_semi")
    )
    updates = merge_contracts(cast_lot_columns(lots.filter(is_recent)))
    return _diff_contracts(
        updates, merge_contracts(cast_lot_columns(baseline)), "left", _coalesce_sql
    )


def _diff_contracts(
    new: DataFrame, old: DataFrame, how: str, value_sql: Callable[[str], str]
) -> DataFrame:
    """Join and diff `new` and `old`. `value_sql` returns the SQL for a field's current value."""
    fields = get_lot_fields(new)
    changed_cols = [
        F.expr(f"if({value_sql(name)} <=> old.{name}, NULL, '{name}')")
        for name in fields
    ]
    is_added = F.col("old.last_src").isNull()
    is_removed = F.col("new.last_src").isNull()
    change_type = (
        F.when(is_added, "added").when(is_removed, "removed").otherwise("changed")
    )
    return (
        new.alias("new")
        .join(old.alias("old"), "cig", how)
        .select(
            "cig",
            change_type.alias("change_type"),
            F.when(~is_added & ~is_removed, F.concat_ws(",", *changed_cols)).alias(
                "changed_columns"
            ),
            F.col(f"old.{AMOUNT}").alias("old_amount"),
            F.expr(value_sql(AMOUNT)).alias("new_amount"),
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
    )


def _coalesce_sql(name: str) -> str:
    return f"coalesce(new.{name}, old.{name})"


def _count_true(conditions: list[str]) -> str:
    return f"size(array_remove(array({', '.join(conditions)}), false))"
