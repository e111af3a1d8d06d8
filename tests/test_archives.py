"""Tests for reading zip archives and CSV files. All corrupt content is synthetic."""

import itertools
import random
import re
import tracemalloc
import zipfile
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlens.jobs import archives, lot_profile_sql, winner_profile_sql
from tenderlens.operators.reshape import HEADLINE_COLUMNS
from tenderlens.schema import LAYOUTS, LOT_COLUMNS, WINNER_COLUMNS
from tenderlens.sources import zips
from tenderlens.sources.portal_csv import assemble_records, read_csv_folder
from tests.support import plain, tables
from tests.support.compare import assert_same_rows, collect_as_map, run_sql
from tests.support.tables import (
    PERSON_TAX_CODE,
    csv_line,
    make_csv,
    make_raw_file,
    read_rows,
    make_zip,
)

LOT_SECTIONS = {
    "file_summary": 1,
    "format_checks": 1,
    "null_rates": 2,
    "category_shares": 2,
    "amount_profile": 1,
    "authority_code_profile": 2,
    "delta_publication_periods": 3,
    "field_diff_counts": 1,
    "outcome_transitions": 2,
}
WINNER_SECTIONS = {
    "winners_overview": 1,
    "winners_per_lot": 2,
    "winner_label_counts": 3,
    "code_kind_shares": 2,
    "person_entity_types": 2,
    "top_code_shapes": 2,
    "names_per_code": 2,
    "joint_venture_leads": 1,
    "join_coverage": 1,
}


def to_summary_row(row: dict, *extra_columns: str) -> dict:
    other_fields = "|".join(
        row.get(name) or "" for name in LOT_COLUMNS if name not in HEADLINE_COLUMNS
    )
    summary = {name: row.get(name) or None for name in HEADLINE_COLUMNS}
    return (
        summary
        | {"other_fields": other_fields}
        | {name: row[name] for name in extra_columns}
    )


def figures(data_dir: str, sql_module, key_lengths: dict[str, int]) -> list[dict]:
    metrics = []
    for section, key_length in key_lengths.items():
        for row in run_sql(data_dir, getattr(sql_module, section.upper())):
            item = "|".join(
                "(null)" if v is None else v for v in list(row.values())[:key_length]
            )
            for measure, value in list(row.items())[key_length:]:
                if measure not in ("first_published", "last_published", "example"):
                    metric_value = None if value is None else float(value)
                    metrics.append(
                        dict(
                            section=section,
                            item=item,
                            measure=measure,
                            figure=metric_value,
                        )
                    )
    return metrics


def unpack(text: str, header=("a", "b")) -> list[tuple[str, str | None]]:
    file = {"path": "p", "sha256": "s", "problem": None, "content": make_zip(text)}
    batches = zips.unpack([pa.RecordBatch.from_pylist([file])], {header: "x"}, {"x"})
    rows = [row for batch in batches for row in batch.to_pylist() if row["is_record"]]
    return [(row["record"], row["problem"]) for row in rows]


def test_validate_archives_checks_file_content(spark, data_dir):
    expected = []
    for file in read_rows(data_dir, "raw_files"):
        members = plain.members(file["content"])
        is_zip = members is not None
        expected.append(
            {
                "path": file["path"],
                "is_zip": is_zip,
                "members": len(members) if is_zip else None,
                "intact": None not in members if is_zip else None,
                "usable": is_zip and len(members) == 1 and None not in members,
            }
        )
    assert_same_rows(archives.validate_archives(spark, data_dir), expected)


def test_detects_schema_drift(spark, data_dir):
    expected = []
    for file in filter(plain.records, read_rows(data_dir, "raw_files")):
        header = plain.records(file)[0]
        layout = "winners" if "aggiudicatari" in file["path"].split("/")[-1] else "lots"
        expected_columns = list(LAYOUTS[layout])
        drift = (
            "reordered" if sorted(header) == sorted(expected_columns) else "different"
        )
        expected.append(
            {
                "path": file["path"],
                "layout": layout,
                "n_columns": len(header),
                "missing_columns": ",".join(
                    name for name in expected_columns if name not in header
                ),
                "extra_columns": ",".join(
                    name for name in header if name not in expected_columns
                ),
                "status": "same" if header == expected_columns else drift,
            }
        )
    assert_same_rows(archives.archive_schema_drift(spark, data_dir), expected)


def test_scans_match_reference_parser(spark, data_dir):
    rows = plain.scan_archive_rows(read_rows(data_dir, "raw_files"))
    lots = [to_summary_row(row, "src", "path") for row in rows["lots"]]
    assert_same_rows(archives.scan_lot_archives(spark, data_dir), lots)
    assert_same_rows(archives.scan_winner_archives(spark, data_dir), rows["winners"])


def test_scan_quarantines_unreadable_files_and_records(spark, awkward_dir, out, caplog):
    archives.scan_lot_archives(spark, awkward_dir, out)
    quarantine = spark.read.parquet(str(out / "quarantine"))
    problems = collect_as_map(quarantine, "path", "problem")
    assert problems["raw/portal/broken/cut.zip"] == "not a zip"
    assert problems["raw/portal/broken/checksum.zip"] == "damaged member"
    assert problems["raw/portal/broken/two_members.zip"] == "2 members instead of one"
    assert problems["raw/portal/drift/reordered.zip"] == "unknown header"
    assert {row.record for row in quarantine.collect()} == {
        None,
        '"too";"few"',
        ";" * 61,
    }
    assert "cannot be read" in caplog.text


def test_scan_preserves_special_characters_and_long_fields(spark, tmp_path):
    tokens = ["a", " ", ";", "\n", "\r", "\\\\", '\\"', "\\a", "\\\n", "\0", "#", "﻿"]
    fields = ["".join(parts) for parts in itertools.product(tokens, repeat=3)] + [
        "x" * 200_000
    ]
    text = csv_line(WINNER_COLUMNS) + "".join(
        f'"{field}";;"";;x;"{field}"\n' for field in fields
    )
    file = make_raw_file("raw/portal/w/w.zip", make_zip(text))
    result = archives.scan_winner_archives(
        spark, tables.write_tables(tmp_path, raw_files=[file])
    )
    assert result.count() == len(fields)
    assert_same_rows(result, plain.scan(file).rows)


@settings(deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(st.text('a;"\\\n\rè', max_size=6), min_size=1, max_size=3), max_size=8
    ),
    block_size=st.integers(1, 30),
)
def test_records_do_not_depend_on_block_boundaries(rows, block_size):
    with mock.patch.object(zips, "BLOCK_SIZE", block_size):
        actual = unpack("A;B\n" + "\n".join(map(csv_line, rows)))
    expected = [
        (csv_line(r)[:-1], None if len(r) == 2 else "wrong number of fields")
        for r in rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("block_size", [1, 9, 1000])
@pytest.mark.parametrize(
    "after", [[], ["5;6"] * 100, ['"5";"6"', '7;"8\n\n9"'], ["5;6", '7;8" x']]
)
def test_unclosed_quote_invalidates_only_its_own_record(block_size, after):
    with mock.patch.object(zips, "BLOCK_SIZE", block_size):
        actual = unpack("\n".join(["a;b", "1;2", '"3;4', *after]))
    assert [record for record, problem in actual if not problem] == ["1;2", *after]
    assert [pair for pair in actual if pair[1]] == [('"3;4', "unclosed quote")]


def test_unclosed_quote_does_not_buffer_rest_of_file():
    content = make_zip('a;b\n"1;2\n' + f"{'x' * 998};\n" * 20_000)
    batch = pa.RecordBatch.from_pylist([{"problem": None, "content": content}])
    tracemalloc.start()
    with mock.patch.object(zips, "BLOCK_SIZE", 50_000):
        row_count = sum(map(len, zips.unpack([batch], {("a", "b"): "x"}, {"x"})))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert row_count == 20_002 and peak_bytes < 2_000_000


def test_checksum_mismatch_discards_all_records_in_archive(spark, tmp_path):
    text = csv_line(WINNER_COLUMNS) + f"{'x' * 10_000};;;;;\n" * 1_000
    valid_zip = make_zip(text, method=zipfile.ZIP_STORED)
    files = [
        make_raw_file("sound.zip", valid_zip),
        make_raw_file("bad.zip", valid_zip.replace(b"xx", b"xy", 1)),
    ]
    result = archives.scan_winner_archives(
        spark, tables.write_tables(tmp_path, raw_files=files)
    )
    assert collect_as_map(result.groupBy("path").count(), "path", "count") == {
        "sound.zip": 1_000
    }


def test_zipped_and_uncompressed_files_yield_same_records(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "1009"})
    rng = random.Random(3)
    tokens = ["a", ";", ";", "\n", "\n", '"', '"', "\\", '";', ';"']
    texts = ["".join(rng.choices(tokens, k=12)) + "\n" for _ in range(3_000)]
    malformed = [
        text
        for text in texts
        if "unclosed quote" in dict(unpack(f"a;b\n{text}")).values()
    ]
    valid_csv = "a;b\n" + "".join(text for text in texts if text not in malformed)

    def write_and_read_records(name: str, text: str) -> list[str]:
        (tmp_path / name).write_text(text)
        lines = spark.read.text(str(tmp_path / name), lineSep="\n")
        return sorted(
            row.record for row in assemble_records(lines).collect() if not row.is_header
        )

    assert write_and_read_records("sound", valid_csv) == sorted(
        record for record, _ in unpack(valid_csv)
    )
    for i, text in enumerate([*malformed[:3], '"1\n"2";3\n']):
        with pytest.raises(Exception, match="unclosed quote in"):
            write_and_read_records(str(i), text)


def test_quote_in_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "file.csv").write_text('x;y\n1;3" Lotto\n2;"a\nb"\n')
    result = read_csv_folder(spark, str(tmp_path), ["x", "y"])
    assert collect_as_map(result, "x", "y") == {"1": '3" Lotto', "2": "a\nb"}


@settings(deadline=None, database=None, max_examples=1000)
@given(
    position=st.integers(0, 139), byte=st.integers(0, 255), length=st.integers(100, 200)
)
def test_inspect_does_not_raise_on_corrupt_archives(position, byte, length):
    content = bytearray(make_zip("a;b\n" + "1;2\n3;4\n5;6\n7;8\n" * 9))
    content[position] = byte
    batch = pa.RecordBatch.from_pylist(
        [{"path": "p", "content": bytes(content[:length])}]
    )
    assert next(zips.inspect([batch])).num_rows == 1


def test_load_csv_folder_is_lossless(spark, awkward_dir, tmp_path):
    lots = read_rows(awkward_dir, "lots")
    for src in {row["src"] for row in lots}:
        text = make_csv([row for row in lots if row["src"] == src])
        (tmp_path / f"{src}.csv").write_bytes(
            text.replace('"esito"', '"ESITO"').encode()
        )
    result = archives.load_csv_folder(spark, str(tmp_path))
    assert_same_rows(result, [to_summary_row(row, "src") for row in lots])


def test_csv_part_files_derive_src_from_partition_directory(spark, tmp_path):
    (tmp_path / "src=a%3Db").mkdir()
    (tmp_path / "src=a%3Db" / "part-0.csv").write_text("x;y\n1;2\n")
    assert read_csv_folder(spark, str(tmp_path), ["x", "y"]).collect() == [
        ("1", "2", "a=b")
    ]


def test_large_csv_preserves_records_across_input_splits(
    spark, tmp_path, session_settings
):
    session_settings({"spark.sql.files.maxPartitionBytes": "997"})
    values = ["".join(parts) for parts in itertools.product('è;"\\\n\r', repeat=4)]
    rows = [*zip(values, reversed(values)), ("line\n" * 1000, None), (None, None)]
    (tmp_path / "large.csv").write_bytes(
        ("\nX;y\n\n" + "".join(map(csv_line, rows))).encode()
    )
    (tmp_path / "small.csv").write_text("x;y\n1;2\n")
    result = read_csv_folder(spark, str(tmp_path), ["x", "y"])
    expected = [dict(x=x, y=y, src="large") for x, y in rows] + [
        dict(x="1", y="2", src="small")
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("text", ["y;x\n1;2\n", "x\n1\n", "x;y\n1;2;3\n"])
def test_read_csv_folder_rejects_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "file.csv").write_text(text)
    with pytest.raises(Exception, match="file.csv|MALFORMED"):
        read_csv_folder(spark, str(tmp_path), ["x", "y"]).collect()


def test_lot_report_metrics_match_profile_queries(spark, data_dir, tmp_path):
    unpacked_dir = plain.build_unpacked_dir(
        tmp_path, data_dir, read_rows(data_dir, "raw_files")
    )
    expected = figures(unpacked_dir, lot_profile_sql, LOT_SECTIONS)
    assert_same_rows(archives.lot_profile_report(spark, data_dir), expected)


def test_winner_report_metrics_match_profile_queries(spark, data_dir, tmp_path):
    unpacked_dir = plain.build_unpacked_dir(
        tmp_path, data_dir, read_rows(data_dir, "raw_files")
    )
    expected = figures(unpacked_dir, winner_profile_sql, WINNER_SECTIONS)
    assert_same_rows(archives.winner_profile_report(spark, data_dir), expected)


def test_markdown_report_is_complete_and_omits_personal_tax_codes(
    spark, awkward_dir, out
):
    archives.lot_profile_report(spark, awkward_dir, out, delta="20260401-cig_csv")
    report = (out / "version=000000" / "report.md").read_text()
    titles = [
        title.lower().replace(" ", "_") for title in re.findall("\n## (.*)", report)
    ]
    assert report.startswith("# Profile of the lot files\n")
    assert titles == [*LOT_SECTIONS, "left_out"]
    diff_section = report.split("## Field diff counts")[1].split("##")[0]
    counts = [int(count) for count in re.findall(r"\n\| \w+ \| (\d+) \|", diff_section)]
    assert len(counts) > 50 and counts == sorted(counts, reverse=True)
    assert (
        "| raw/portal/broken/no_member.zip | 0 members instead of one | 0 |" in report
    )
    assert all(line[:1] in ("", "#", "|") for line in report.split("\n"))
    assert not re.search(rf"\b{PERSON_TAX_CODE}\b", report, re.IGNORECASE | re.ASCII)


def test_winner_report_without_lots_omits_join_coverage(spark, awkward_dir, out):
    result = archives.winner_profile_report(spark, awkward_dir, out, with_lots=False)
    assert {row.section for row in result.collect()} == set(WINNER_SECTIONS) - {
        "join_coverage"
    }
    assert "| AAAAAA99A99A999A |" in (out / "version=000000" / "report.md").read_text()


def test_report_reads_only_selected_archives(spark, awkward_dir, out):
    selected_paths = ["raw/portal/aggiudicatari/aggiudicatari_csv.zip"]
    result = archives.winner_profile_report(
        spark, awkward_dir, out, archives=selected_paths
    )
    assert {row.item.split("|")[0] for row in result.collect()} == {"aggiudicatari_csv"}
    assert "broken" not in (out / "version=000000" / "report.md").read_text()
    with pytest.raises(FileNotFoundError, match="other.zip"):
        archives.lot_profile_report(
            spark, awkward_dir, archives=[*selected_paths, "other.zip"]
        )
