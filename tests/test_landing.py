import csv
import io
import itertools

import pytest
from pyspark.sql.functions import col

from tests.builders import CSV_HEADER, make_csv_line, write_csv
from tracklake.frames import create_small_df
from tracklake.functions.csv_fields import split_fields
from tracklake.operators.deliveries import parse_lines, delivery_summary, infer_types
from tracklake.plans.bronze import load_landing, scan_landing
from tracklake.schemas import LANDING_LINES
from tracklake.sources import landing
from tracklake.sources.landing import number_lines, read_landing, restore_landing
from tracklake.sources.scratch import materialize

# Synthetic, deliberately malformed lines keyed by expected reject reason (None for valid lines).
LINES_BY_REJECT_REASON = {
    None: [
        make_csv_line(
            "a",
            popularity="+7",
            explicit="tRuE",
            tempo="1.5E+2",
            energy=".5",
            valence="5.",
        ),
        make_csv_line("a", popularity="N/A", tempo='"nan"', explicit='""', key="-0"),
        make_csv_line('"a"', track_name='"' + 'long, ""quoted"" ' * 20000 + '"'),
    ],
    "empty_line": [""],
    "bad_shape": [
        " ",
        make_csv_line("a")[:30],
        make_csv_line("a") + ",",
        make_csv_line("a", track_name='"never closed'),
        make_csv_line("a", track_name='stray " quote'),
        make_csv_line("a", track_name='"text" after'),
    ],
    "bad_type": [
        CSV_HEADER,
        *(
            make_csv_line("a", popularity=text)
            for text in (" 5", "5.0", "2147483648", "high", "５")
        ),
        *(
            make_csv_line("a", tempo=text)
            for text in ("1e999", "inf", "NAN", "1d", "0x1p3", "1 ", ".")
        ),
        *(make_csv_line("a", explicit=text) for text in ("1", "yes", "t")),
    ],
    "missing_id": [make_csv_line(""), make_csv_line('"NULL"')],
}


def make_landing_lines_df(spark, lines, first=2):
    rows = [("f.csv", line_no, line) for line_no, line in enumerate(lines, first)]
    return create_small_df(spark, rows, LANDING_LINES.toDDL())


def test_parse_lines_assigns_first_matching_reject_reason(spark):
    expected = {
        line: reason
        for reason, lines in LINES_BY_REJECT_REASON.items()
        for line in lines
    }
    reasons = (
        parse_lines(make_landing_lines_df(spark, expected))
        .select("line_no", "reason")
        .collect()
    )
    assert dict(zip(expected, (reason for _, reason in sorted(reasons)))) == expected


def test_parse_lines_preserves_string_values(spark):
    line = make_csv_line(
        " a ", artists='"say ""hi"", ok"', album_name="C:\\", track_name='"\\"'
    )
    row = parse_lines(make_landing_lines_df(spark, [line])).first()
    assert row[3:7] == (" a ", 'say "hi", ok', "C:\\", "\\")


def parse_fields_strict(line):
    """Parse a CSV line, returning None unless some valid quoting of its fields reproduces it."""
    fields = next(csv.reader(io.StringIO(line)), [""])
    quoting_variants = [
        ['"' + field.replace('"', '""') + '"']
        + ([] if set(field) & set('",') else [field])
        for field in fields
    ]
    return (
        fields if line in map(",".join, itertools.product(*quoting_variants)) else None
    )


def test_split_fields_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(9)
        for chars in itertools.product('a",', repeat=length)
    ]
    split_df = make_landing_lines_df(spark, lines).select(
        "line", split_fields(col("line"))
    )
    for line, fields in split_df.collect():
        assert (
            fields and [f.replace('""', '"') for f in fields]
        ) == parse_fields_strict(line), line


def test_summary_includes_header_only_file(spark):
    summary_df = delivery_summary(
        parse_lines(make_landing_lines_df(spark, [CSV_HEADER], first=1))
    )
    assert summary_df.collect() == [("f.csv", 0, 0, 0, 0, 0, 0)]


def test_infer_types_picks_narrowest_compatible_type(spark):
    lines = [
        make_csv_line("1", key="1.0", mode="NA", duration_ms=2**63),
        make_csv_line("2", mode=""),
    ]
    inferred_df = infer_types(make_landing_lines_df(spark, lines)).select(
        "column_name", "inferred_type"
    )
    assert dict(inferred_df.collect()).items() >= {
        ("track_id", "bigint"),
        ("key", "double"),
        ("mode", "double"),
        ("duration_ms", "double"),
        ("explicit", "boolean"),
        ("artists", "string"),
    }


def test_lines_are_numbered_across_file_splits(spark, tmp_path, spark_setting):
    lines = [f"line {line_no}" if line_no % 50 else "" for line_no in range(2, 3000)]
    write_csv(tmp_path / "big file+1%.csv", *lines, end="\r\n")
    spark_setting("spark.sql.files.maxPartitionBytes", "2000")
    expected = [
        ("big file+1%.csv", *entry)
        for entry in enumerate([CSV_HEADER, *lines], start=1)
    ]
    assert (
        sorted(number_lines(read_landing(spark, str(tmp_path))).collect()) == expected
    )


def test_line_numbers_are_stable_when_split_size_changes_mid_scan(
    lake, tmp_path, monkeypatch, spark_setting
):
    def materialize_then_increase_split_size(df):
        materialized_df = materialize(df)
        spark_setting("spark.sql.files.maxPartitionBytes", "7000")
        return materialized_df

    write_csv(
        tmp_path / "landing" / "a.csv",
        *(make_csv_line("t", row_no=n) for n in range(2, 300)),
    )
    spark_setting("spark.sql.files.maxPartitionBytes", "3000")
    monkeypatch.setattr(landing, "materialize", materialize_then_increase_split_size)
    scanned_df = scan_landing(lake, str(tmp_path / "landing")).select(
        "line_no", "row_no"
    )
    assert sorted(scanned_df.collect()) == [(n, n) for n in range(2, 300)]


def test_restore_landing_round_trips_csv_lines(spark, tmp_path):
    file_names = ("a.csv", "_odd name/50%+x=y.csv", "é:[1].csv", "a.CSV", "a.csv.tmp")
    line_numbers = [line_no for line_no in range(1, 40) if line_no not in (7, 8, 21)]
    rows = [
        (name, n, f"text {-n}" * (n % 5)) for name in file_names for n in line_numbers
    ]
    archive_df = create_small_df(spark, rows[::-1], LANDING_LINES.toDDL())
    restore_landing(archive_df, str(tmp_path), lines_per_piece=10)
    expected = sorted(row for row in rows if row[0].endswith(".csv"))
    assert (
        sorted(number_lines(read_landing(spark, str(tmp_path))).collect()) == expected
    )


def test_load_keeps_last_record_per_track_and_quarantines_invalid_lines(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    write_csv(
        landing_dir / "b.csv",
        make_csv_line("x", popularity=2),
        make_csv_line("x", popularity=""),
        "cut",
    )
    write_csv(
        landing_dir / "a.csv",
        make_csv_line("y"),
        make_csv_line(""),
        make_csv_line("y"),
        make_csv_line("x", row_no=9),
    )
    write_csv(landing_dir / "c.txt", make_csv_line("ignored"))
    assert load_landing(lake, str(landing_dir)).row_count == 2
    bronze_df = lake.bronze.read().select("track_id", "popularity")
    assert dict(bronze_df.collect()) == {"x": None, "y": 50}
    assert sorted(lake.quarantine("landing_lines").read().collect()) == [
        ("a.csv", 3, "missing_id", make_csv_line("")),
        ("b.csv", 4, "bad_shape", "cut"),
    ]

    write_csv(tmp_path / "next" / "a.csv", make_csv_line("z"))
    load_landing(lake, str(tmp_path / "next"))
    assert lake.bronze.read().select("track_id").collect() == [("z",)]


def test_load_fails_without_a_csv_file(lake, tmp_path):
    write_csv(tmp_path / "landing" / "a.CSV", make_csv_line("x"))
    with pytest.raises(FileNotFoundError):
        load_landing(lake, str(tmp_path / "landing"))
