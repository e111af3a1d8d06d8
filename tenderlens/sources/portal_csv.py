"""Parse the portal's CSV dialect: `;` delimiter, `"` quote character and backslash escapes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tenderlens.functions.files import path_segment
from tenderlens.schema import LOT_COLUMNS, text_schema
from tenderlens.sources.csv_grammar import (
    CLOSING_QUOTE,
    QUOTED_CONTENT,
    UNCLOSED_RECORD_PREFIX,
)
from tenderlens.storage.workspace import materialize

DIALECT = {"sep": ";", "quote": '"', "escape": "\\"}

_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "*.csv",
    "lineSep": "\n",
}
_BLOCK_KEY = ["file_path", "file_block_start"]


def parse_record(record: Column, columns: Sequence[str]) -> Column:
    """Parse a CSV record into one string column per field.

    Using a Spark generator prevents filter pushdown from parsing a record twice.
    """
    return F.inline(F.array(F.from_csv(record, text_schema(columns), DIALECT)))


def read_csv_folder(
    spark: SparkSession, folder: str, columns: Sequence[str] = LOT_COLUMNS
) -> DataFrame:
    """Read all `.csv` files under a folder into a DataFrame of strings with a `src` column.

    `src` is the file name without `.csv`, or the partition value for part files in a `src=<name>`
    folder. The read fails on a header that does not match `columns` (case-insensitive), a record
    with the wrong field count, or an unclosed quote. Large files are split across tasks.
    """
    parsed_df = _parse_strictly(
        assemble_records(spark.read.text(folder, **_READ_OPTIONS)), columns
    )
    return parsed_df.select(*columns, _src_from_uri(F.col("file_path")).alias("src"))


def assemble_records(text_df: DataFrame) -> DataFrame:
    """Assemble text lines into CSV `record`s, flagging the first in each file with `is_header`.

    Spark cannot split a multiline CSV file, but it can split a text file by line. Each line is
    treated as a state transition: whether it ends inside a quoted value (1) or not (0), computed
    for both possible starting states. These transitions are composed within each block, then
    across the blocks of each file.
    """
    line = F.col("value")

    def starts_with(pattern: str) -> Column:
        return line.rlike(rf"\A{pattern}").cast("int")

    # Materialize because two scans of the same file may split it into different blocks.
    lines_df = materialize(
        text_df.select(
            *[f"_metadata.{name}" for name in _BLOCK_KEY],
            F.monotonically_increasing_id().alias("position"),
            line,
            starts_with(UNCLOSED_RECORD_PREFIX).alias("from_outside"),
            starts_with(rf'{QUOTED_CONTENT}(?:\z|";{UNCLOSED_RECORD_PREFIX})').alias(
                "from_inside"
            ),
            (line != "").cast("int").alias("filled"),
        )
    )
    block_window = Window.partitionBy(_BLOCK_KEY).orderBy("position")
    line_states_df = _accumulate_quote_state(lines_df, block_window)
    entry_state = F.col("entry")
    ends_inside = F.when(entry_state == 1, F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    begins_inside = F.coalesce(F.lag(ends_inside).over(block_window), entry_state)
    annotated_df = line_states_df.join(
        _block_entry_states(line_states_df), _BLOCK_KEY
    ).withColumns(
        {
            "begins_inside": begins_inside == 1,
            "ends_inside": ends_inside == 1,
            "is_header": F.col("filled_before") + F.sum("filled").over(block_window)
            == 1,
        }
    )
    return _group_lines_into_records(annotated_df, block_window)


def _accumulate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the `from_outside` and `from_inside` transitions cumulatively over the window.

    A transition preserves, flips or resets the state, so only flips since the last reset matter.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flips = F.col("flips")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + flips), ignorenulls=True
    ).over(window)
    state_columns = ("from_outside", "from_inside")
    states = {
        name: (F.coalesce(last_reset, F.lit(initial)) + flips) % 2
        for initial, name in enumerate(state_columns)
    }
    return transitions_df.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(window)
    ).withColumns(states)


def _block_entry_states(line_states_df: DataFrame) -> DataFrame:
    """Return each block's `entry` state, preceding non-empty line count and previous record end."""
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    state_columns = ("from_outside", "from_inside")
    position = F.col("position")
    blocks_df = line_states_df.groupBy(_BLOCK_KEY).agg(
        *(F.max_by(name, position).alias(name) for name in state_columns),
        F.array(
            *(F.max(F.when(F.col(name) == 0, position)) for name in state_columns)
        ).alias("ends"),
        F.sum("filled").alias("filled"),
    )
    last_record_end = F.col("ends")[F.col("entry").cast("int")]
    is_valid = F.lead("filled").over(file_window).isNotNull() | (
        F.col("from_outside") == 0
    )
    entry_state = F.when(
        is_valid, F.lag("from_outside", 1, 0).over(file_window)
    ).otherwise(_unclosed_quote_error())
    return (
        _accumulate_quote_state(blocks_df, file_window)
        .withColumn("entry", entry_state)
        .select(
            *_BLOCK_KEY,
            "entry",
            (F.sum("filled").over(file_window) - F.col("filled")).alias(
                "filled_before"
            ),
            F.last(last_record_end, ignorenulls=True)
            .over(_preceding_rows(file_window))
            .alias("ended_before"),
        )
    )


def _group_lines_into_records(
    lines_df: DataFrame, block_window: WindowSpec
) -> DataFrame:
    """Group lines into records, keyed by the end position of the previous record.

    A malformed record raises an error before its lines are aggregated.
    """
    line, begins_inside, ends_inside = map(
        F.col, ("value", "begins_inside", "ends_inside")
    )
    last_record_end = F.max(F.when(~ends_inside, F.col("position"))).over(
        _preceding_rows(block_window)
    )
    is_valid = ~begins_inside | line.rlike(rf"\A{QUOTED_CONTENT}(?:\z|{CLOSING_QUOTE})")
    validated_line = (
        F.when(is_valid, line).otherwise(_unclosed_quote_error()).alias("line")
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_block_start", "position", validated_line))
    )
    multiline_df = (
        lines_df.withColumn("after", F.coalesce(last_record_end, "ended_before"))
        .filter(begins_inside | ends_inside)
        .groupBy("file_path", "after")
        .agg(
            F.array_join(sorted_lines["line"], "\n").alias("record"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    single_line_df = lines_df.filter(~begins_inside & ~ends_inside & (line != ""))
    return multiline_df.drop("after").union(
        single_line_df.select("file_path", line, "is_header")
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unclosed_quote_error() -> Column:
    return F.raise_error(F.concat(F.lit("unclosed quote in "), "file_path"))


def _parse_strictly(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields = F.from_csv("record", text_schema(columns), DIALECT | {"mode": "FAILFAST"})
    header_names = F.split(F.lower(F.translate("record", '"', "")), ";")
    header_error = F.raise_error(F.concat(F.lit("unexpected header in "), "file_path"))
    is_data = (
        F.when(~F.col("is_header"), True)
        .when(header_names == F.lit([name.lower() for name in columns]), False)
        .otherwise(header_error)
    )
    return records_df.filter(is_data).select(F.inline(F.array(fields)), "file_path")


def _src_from_uri(uri: Column) -> Column:
    parent, file_name = (
        _percent_decode(path_segment(uri, position)) for position in (2, 1)
    )
    return (
        F.when(parent == "src=__HIVE_DEFAULT_PARTITION__", "")
        .when(
            parent.startswith("src="),
            _percent_decode(F.regexp_replace(parent, r"\Asrc=", "")),
        )
        .otherwise(F.regexp_replace(file_name, r"\.csv\z", ""))
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
