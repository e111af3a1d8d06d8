"""Profile zipped source files and write a Markdown report and a metrics table."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tenderlens.functions.text import label
from tenderlens.operators import deltas, lot_profile, winner_profile
from tenderlens.operators.reshape import union_all
from tenderlens.plans.concurrency import run_concurrently
from tenderlens.sinks import markdown
from tenderlens.sinks.layouts import PARQUET
from tenderlens.sources.archives import UnpackedArchives, unpack_archives
from tenderlens.storage.folders import Folder
from tenderlens.storage.versions import Versions
from tenderlens.storage.workspace import materialize, scratch

FIGURES_SCHEMA = "section string, item string, measure string, figure double"

Profile = Callable[[DataFrame], DataFrame]


class ReportSection(NamedTuple):
    """A report table. If set, `ranked_by` sorts rows descending ahead of the last key column."""

    name: str
    profile: Profile
    key: Sequence[str]
    ranked_by: str | None = None


LOT_SECTIONS = (
    ReportSection("file_summary", lot_profile.file_summary, ["src"]),
    ReportSection("format_checks", lot_profile.format_checks, ["src"]),
    ReportSection("null_rates", lot_profile.null_rates, ["src", "column_name"]),
    ReportSection(
        "category_shares",
        lot_profile.category_shares,
        ["column_name", "category"],
        "n_rows",
    ),
    ReportSection("amount_profile", lot_profile.amount_profile, ["column_name"]),
    ReportSection(
        "authority_code_profile",
        lot_profile.authority_code_profile,
        ["column_name", "kind"],
    ),
)
WINNER_SECTIONS = (
    ReportSection("winners_overview", winner_profile.overview, ["src"]),
    ReportSection(
        "winners_per_lot", winner_profile.winners_per_lot, ["src", "rows_per_cig"]
    ),
    ReportSection(
        "winner_label_counts",
        winner_profile.label_counts,
        ["src", "column_name", "category"],
    ),
    ReportSection(
        "code_kind_shares",
        winner_profile.code_kind_shares,
        ["src", "kind"],
        "distinct_codes",
    ),
    ReportSection(
        "person_entity_types",
        winner_profile.person_entity_types,
        ["src", "tipo_soggetto"],
    ),
    ReportSection(
        "top_code_shapes",
        winner_profile.top_code_shapes,
        ["src", "shape"],
        "distinct_codes",
    ),
    ReportSection("names_per_code", winner_profile.names_per_code, ["src", "n_names"]),
    ReportSection("joint_venture_leads", winner_profile.joint_venture_leads, ["src"]),
)


def profile_lots(
    archives: DataFrame, root: Folder, delta_src: str | None = None
) -> DataFrame:
    """Profile the lot archives and compare a delta (default: the latest) with the other files."""
    with scratch(root.spark):
        unpacked = unpack_archives(archives, ["lots"])
        lots = materialize(unpacked.rows("lots").drop("path", "sha256"))
        delta_src = delta_src or deltas.get_latest_delta(lots)
        sections = [*LOT_SECTIONS, *(_delta_sections(delta_src) if delta_src else ())]
        return _write_report("Profile of the lot files", lots, sections, unpacked, root)


def profile_winners(
    archives: DataFrame, root: Folder, lot_archives: DataFrame | None = None
) -> DataFrame:
    """Profile the winner archives, including join coverage against `lot_archives` if given."""
    with scratch(root.spark):
        same_source = lot_archives is archives
        unpacked = unpack_archives(
            archives, ["winners", "lots"] if same_source else ["winners"]
        )
        winners = materialize(unpacked.rows("winners").drop("path", "sha256"))
        sections = list(WINNER_SECTIONS)
        if lot_archives is not None:
            lots = (
                unpacked if same_source else unpack_archives(lot_archives, ["lots"])
            ).rows("lots")
            coverage = partial(winner_profile.join_coverage, lots=lots)
            sections.append(ReportSection("join_coverage", coverage, ["src"]))
        return _write_report(
            "Profile of the winner files", winners, sections, unpacked, root
        )


def _delta_sections(delta_src: str) -> list[ReportSection]:
    def with_delta_flag(compare: Profile) -> Profile:
        return lambda lots: compare(deltas.flag_delta_rows(lots, delta_src))

    period_cols = ["src", "pub_year", "pub_month"]
    outcome_cols = ["old_outcome", "new_outcome"]
    diff_profile = with_delta_flag(deltas.field_diff_counts)
    return [
        ReportSection(
            "delta_publication_periods", deltas.publication_periods, period_cols
        ),
        ReportSection(
            "field_diff_counts", diff_profile, ["column_name"], "n_different"
        ),
        ReportSection(
            "outcome_transitions",
            with_delta_flag(deltas.outcome_transitions),
            outcome_cols,
        ),
    ]


def _write_report(
    title: str,
    df: DataFrame,
    sections: Sequence[ReportSection],
    unpacked: UnpackedArchives,
    root: Folder,
) -> DataFrame:
    """Commit `report.md` and `figures` as the next version of `root`. Each section runs once."""
    spark = root.spark

    def materialize_section(position: int, section: ReportSection) -> DataFrame:
        return materialize(_render_section(section, df, position))

    section_dfs = run_concurrently(
        spark, *[partial(materialize_section, *pair) for pair in enumerate(sections)]
    )
    profile_df = union_all(*section_dfs)
    metrics = profile_df.select(
        "section", "item", F.explode("figures").alias("measure", "figure")
    )
    rejected_section = ReportSection("left_out", _count_problems, ["path", "problem"])
    document = union_all(
        _literal_line_df(spark, f"# {title}"),
        profile_df,
        _render_section(rejected_section, unpacked.rejected(), len(sections)),
    )

    versions = Versions(root)
    with versions.commit() as staging:
        run_concurrently(
            spark,
            lambda: PARQUET.write(metrics, staging / "figures"),
            lambda: markdown.write_document(
                document, ["position", "place"], staging, "report.md"
            ),
        )
    return PARQUET.read(versions.latest() / "figures", FIGURES_SCHEMA)


def _count_problems(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("path", "problem").agg(F.count("record").alias("records"))


def _render_section(section: ReportSection, df: DataFrame, position: int) -> DataFrame:
    """Render a section in a common schema: a heading plus `item`, `line` and `figures` per row."""
    table = section.profile(df)
    metric_cols = [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]
    metric_values = F.array(*[F.col(column).cast("double") for column in metric_cols])
    *group_keys, last_key = [label(F.col(column)) for column in section.key]
    rank = -F.col(section.ranked_by) if section.ranked_by else F.lit(0).cast("long")
    sort_key = F.struct(
        F.concat_ws("|", *group_keys).alias("group"),
        rank.alias("rank"),
        last_key.alias("key"),
    )
    body = table.select(
        F.concat_ws("|", *group_keys, last_key).alias("item"),
        markdown.table_line(table).alias("line"),
        F.map_from_arrays(F.lit(metric_cols), metric_values).alias("figures"),
        sort_key.alias("place"),
    )
    heading = markdown.table_heading(
        section.name.replace("_", " ").capitalize(), table.columns
    )
    lines = union_all(body, _literal_line_df(table.sparkSession, heading))
    return lines.withColumns(
        {"position": F.lit(position), "section": F.lit(section.name)}
    )


def _literal_line_df(spark: SparkSession, text: str) -> DataFrame:
    """Return a single `line` row. Its sort columns are null after a union, so it sorts first."""
    return spark.range(1, numPartitions=1).select(F.lit(text).alias("line"))
