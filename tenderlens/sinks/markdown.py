"""Render result tables to a single Markdown file without collecting rows to the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tenderlens.functions.tax_codes import hide_personal_codes
from tenderlens.storage.folders import Folder


def table_line(df: DataFrame) -> Column:
    """Format each row as a Markdown table row, masking anything resembling a personal tax code."""
    cells = F.array(*map(_format_cell, df.schema.fields))
    return F.concat(F.lit("| "), F.array_join(cells, " | ", ""), F.lit(" |"))


def table_heading(title: str, columns: Sequence[str]) -> str:
    """Return the section heading, header row and separator row of a Markdown table."""
    return f"\n## {title}\n\n| {' | '.join(columns)} |\n|{' --- |' * len(columns)}"


def write_document(
    lines: DataFrame, sort_cols: Sequence[str], folder: Folder, name: str
) -> None:
    """Write the `line` column to one file, ordered by `sort_cols`. Use only for small aggregates."""
    with folder.temporary() as temp_folder:
        parts = temp_folder / "parts"
        lines.repartition(1).sortWithinPartitions(*sort_cols).select("line").write.text(
            parts.path
        )
        (part_file,) = parts.names()
        (parts / part_file).move_to(folder / name)


def _format_cell(field: StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        return F.call_function("format_number", value, F.lit("#,##0.##"))
    # `shape` needs no masking: it resembles a tax code, but its letters and digits are placeholders.
    text = value if field.name == "shape" else hide_personal_codes(value.cast("string"))
    return F.translate(F.regexp_replace(text, r"[\\|<]", r"\\$0"), "\r\n", "  ")
