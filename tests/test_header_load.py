import csv
import io
import math
import re
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_rows, run_sql
from tracklake.functions.csv_fields import NULL_MARKERS
from tracklake.plans.bronze import DELIVERY_LAYOUTS, load_by_header
from tracklake.plans.silver import refresh_silver
from tracklake.queries import ingest
from tracklake.schemas import RAW_TRACKS, SILVER_TRACKS
from tracklake.sources import csv_records
from tracklake.sources.landing import read_landing


def parse_field(text, data_type):
    """Parse a field as `data_type`. Raise `ValueError` or `LookupError` if it is invalid."""
    if text is None or data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}[text.lower()]
    if (
        data_type == "double"
        and re.fullmatch(r"[\d.eE+-]+", text)
        and math.isfinite(float(text))
    ):
        return float(text)
    number = int(re.findall(r"\A([+-]?\d+)(?:\.0)?\Z", text)[0])
    if abs(number) >= 2 ** (31 if data_type == "int" else 63):
        raise ValueError(text)
    return number


def load_with_csv_module(contents: dict[str, str]) -> list[tuple]:
    tracks = {}
    for file_name, content in sorted(contents.items()):
        try:
            header, *records = filter(
                None, csv.reader(io.StringIO(content), strict=True)
            )
        except csv.Error:
            continue
        if not file_name.endswith(".csv") or any(
            len(fields) > len(header) for fields in records
        ):
            continue
        seen, column_names = Counter(), []
        for name in (name or f"Unnamed: {index}" for index, name in enumerate(header)):
            column_names.append(f"{name}.{seen[name]}" if seen[name] else name)
            seen[name] += 1
        for record_no, fields in enumerate(records, start=1):
            non_null_fields = {
                name: text
                for name, text in zip(column_names, fields)
                if text not in NULL_MARKERS
            }
            raw_values = [
                non_null_fields.pop(name, None)
                for name in ["Unnamed: 0", *RAW_TRACKS.names[1:]]
            ]
            try:
                values = [
                    parse_field(t, f.dataType.simpleString())
                    for t, f in zip(raw_values, RAW_TRACKS)
                ]
            except (ValueError, LookupError):
                continue
            tracks[values[1]] = (
                file_name,
                record_no,
                *values,
                list(non_null_fields.items()),
            )
    return [row for track_id, row in tracks.items() if track_id is not None]


def test_header_load_matches_csv_module(spark, data_dir):
    contents = defaultdict(str)
    for name, _, line in run_sql(data_dir, "FROM delivery_lines ORDER BY ALL")[1]:
        contents[name] += line + "\n"
    loaded_df = ingest.bronze_header_load(spark, data_dir)
    assert loaded_df.columns == [
        "file_name",
        "record_no",
        *RAW_TRACKS.names,
        "extra_fields",
    ]
    assert_same_rows(loaded_df.collect(), load_with_csv_module(contents))


def test_load_maps_columns_by_name_audits_layouts_and_rejects_malformed_files(
    lake, tmp_path
):
    # All files are synthetic, and the last three are deliberately malformed.
    contents = {
        "_first.csv": "valence,track_id,energy\r\n0.1,a,0.9\r\n\r\n0.2,b,0.8\r\n",
        "more.csv": ',track_id,key,x,x,,Energy\n7,b,62.0,1,"2\r\n",3,N/A\n8,c\n9,d,six\n10,,1\n',
        "cut.csv": 'track_id,track_name\ne,fine\nf,"never closed\n',
        "stray.csv": 'track_id,track_name\ng,a "quoted" word\n',
        "wide.csv": "track_id\nh\ni,surplus\n",
    }
    (landing_dir := tmp_path / "landing").mkdir()
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content.encode())
    assert load_by_header(lake, str(landing_dir)).row_count == 3

    columns = [
        "track_id",
        "file_name",
        "record_no",
        "row_no",
        "key",
        "energy",
        "extra_fields",
    ]
    assert sorted(lake.bronze.read().select(columns).collect()) == [
        ("a", "_first.csv", 1, None, None, 0.9, []),
        (
            "b",
            "more.csv",
            1,
            7,
            62,
            None,
            [("x", "1"), ("x.1", "2\r\n"), ("Unnamed: 5", "3")],
        ),
        ("c", "more.csv", 2, 8, None, None, []),
    ]
    assert sorted(lake.quarantine("delivery_records").read().collect()) == [
        ("more.csv", 3, "bad_type", ["9", "d", "six"]),
        ("more.csv", 4, "missing_id", ["10", None, "1"]),
    ]
    layouts = {
        row.file_name: row
        for row in lake.table("audit", DELIVERY_LAYOUTS).read().collect()
    }
    rejections = [layouts[name].rejection for name in contents]
    assert rejections == [None, None, "unclosed_quote", "bad_quoting", "surplus_field"]
    assert layouts["more.csv"].extra_columns == ["x", "x.1", "Unnamed: 5", "Energy"]
    assert len(layouts["more.csv"].absent_columns) == 18
    refresh_silver(lake, export=False)
    assert lake.silver.read().columns == SILVER_TRACKS.names


def test_multiline_csv_is_parsed_across_partitions(spark, tmp_path, spark_setting):
    titles = [
        f'{n} "x"' + "\n7,like a record\n" * (n % 4) * (n % 7) for n in range(400)
    ]
    titles[200] = "\nspans whole splits" * 500
    with (tmp_path / "big.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("n", "title"), *enumerate(titles)])
    spark_setting("spark.sql.files.maxPartitionBytes", "2000")
    assert read_landing(spark, str(tmp_path)).rdd.getNumPartitions() > 15
    records_df = csv_records.scan_csv(spark, str(tmp_path)).records.select(
        "record_no", "fields"
    )
    assert sorted(records_df.collect()) == [
        (n + 1, [str(n), t]) for n, t in enumerate(titles)
    ]


def test_read_csv_infers_schema_ignoring_null_markers(spark, tmp_path):
    content = ',n,x,ok,text,void\n0,1,N/A,True,"a\nb",\n1,NA,2.5,false,None,\n'
    (tmp_path / "a.csv").write_text(content)
    df = csv_records.read_csv(spark, str(tmp_path))
    assert df.schema.simpleString() == (
        "struct<row_no:bigint,n:bigint,x:double,ok:boolean,text:string,void:double>"
    )
    expected = [(0, 1, None, True, "a\nb", None), (1, None, 2.5, False, None, None)]
    assert df.orderBy("row_no").collect() == expected


def test_read_csv_rejects_record_exceeding_max_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 3)
    (tmp_path / "a.csv").write_text('title\n"1\n2\n3\n4"\n')
    with pytest.raises(ValueError, match="bad_quoting"):
        csv_records.read_csv(spark, str(tmp_path))
