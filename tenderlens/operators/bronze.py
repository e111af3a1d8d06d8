"""Bronze layer: cast source rows to their types and normalize formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.text import clean
from tenderlens.functions.values import to_amount, to_code, to_cpv8, to_date, to_integer
from tenderlens.schema import CATEGORY, LOT_COLUMNS, WINNER_COLUMNS, lot_type

_PARSERS = {"decimal(18,2)": to_amount, "date": to_date, "int": to_integer}


def cast_lot_columns(lots: DataFrame) -> DataFrame:
    """Clean and cast the lot columns present. Never drops rows or fails on malformed values."""
    return lots.withColumns(
        {name: _cast_column(name) for name in lots.columns if name in LOT_COLUMNS}
    )


def clean_winners(winners: DataFrame) -> DataFrame:
    """Clean the winner columns present, keeping them as strings."""
    columns = [name for name in winners.columns if name in WINNER_COLUMNS]
    return winners.withColumns({name: clean(F.col(name)) for name in columns})


def _cast_column(name: str) -> Column:
    if name == CATEGORY:
        return to_cpv8(F.col(name))
    if name.startswith("cod_"):
        return to_code(F.col(name))
    return _PARSERS.get(lot_type(name), clean)(F.col(name))
