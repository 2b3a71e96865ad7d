import datetime
import json
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.builders import NAN, make_silver_df, track
from tests.compare import assert_same_rows, run_sql
from tracklake.frames import create_small_df
from tracklake.plans.silver import SILVER_EXPORT, refresh_silver_from_records
from tracklake.queries import cleaning_sql, gold_sql
from tracklake.queries import records as record_queries
from tracklake.schemas import SILVER_TRACKS, STORE_RECORDS
from tracklake.sources.records import (
    decode_records,
    encode_records,
    has_prefix,
    matches_pattern,
)


def make_records_df(spark, entries):
    return create_small_df(spark, entries, STORE_RECORDS.toDDL())


def decode(spark, values):
    decoded_df = decode_records(
        make_records_df(spark, [(value, value) for value in values]), SILVER_TRACKS
    )
    return {row.record_key: row for row in decoded_df.collect()}


def is_json_object(text):
    def reject_non_nan_constant(constant):
        if constant != "NaN":
            raise ValueError(constant)

    try:
        return isinstance(
            json.loads(text, parse_constant=reject_non_nan_constant), dict
        )
    except ValueError:
        return False


def test_valid_flag_matches_json_module(spark):
    # Synthetic records, deliberately corrupted.
    valid_json = '{"name": "a \\"NaN\\"", "tempo": NaN, "key": 1, "x": {"y": [1.5, "z"]}, "mode": true}'
    values = {
        "{}",
        " {} ",
        "17",
        "null",
        "[{}]",
        '"{}"',
        " ",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
    }
    values |= {
        '{"a": Infinity}',
        '{"a": -NaN}',
        '{"a": 1,}',
        '{"a": 1, "a": 2}',
        '{"a": 01}',
    }
    rng = random.Random(0)
    for pos in range(len(valid_json)):
        values |= {valid_json[: pos + 1], valid_json[:pos] + valid_json[pos + 1 :]}
        values |= {
            valid_json[:pos] + char + valid_json[pos:]
            for char in rng.sample('{}[]",:\\ N0\n', 6)
        }
    for value, row in decode(spark, values).items():
        assert row.valid == is_json_object(value), value
        assert row.valid or set(row[2:]) == {None}
    validity_df = decode_records(
        make_records_df(spark, [(v, v) for v in values]), StructType()
    )
    assert dict(validity_df.collect()) == {
        value: is_json_object(value) for value in values
    }


FIELD_CASES = [
    ("popularity", "62.0", 62),
    ("popularity", "6.2e1", 62),
    *(
        ("popularity", text, None)
        for text in ("62.5", '"62"', "true", "[62]", "3000000000", "NaN")
    ),
    ("duration_ms", "9007199254740993", 9007199254740993),
    ("duration_ms", "5.0", 5),
    *(("duration_ms", text, None) for text in ("5.5", '"5"', "true", "1e30")),
    ("tempo", "120", 120.0),
    *(
        ("tempo", text, None)
        for text in ('"1.5"', '"NaN"', '""', "false", '{"tempo": 1}')
    ),
    *(("explicit", text, None) for text in ("1", '"true"')),
    ("name", '"NaN"', "NaN"),
    ("name", '": NaN, \\u00e9\\n"', ": NaN, é\n"),
    ("name", '""', ""),
    *(("name", text, None) for text in ("NaN", "12", "true", '["a"]', "{}")),
    ("artists", '["a", ""]', ["a", ""]),
    ("artists", "[]", []),
    *(("artists", text, None) for text in ('"a"', "[1]", "NaN")),
    ("release_date", '"2020-01-02T03:04:05"', datetime.datetime(2020, 1, 2, 3, 4, 5)),
    *(("release_date", text, None) for text in ('"soon"', "2020")),
]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    values = [f'{{"{name}": {text}, "Unnamed: 0": 7}}' for name, text, _ in FIELD_CASES]
    rows = decode(spark, values)
    for value, (name, _, expected) in zip(values, FIELD_CASES):
        row = rows[value]
        assert (row.valid, row.row_no, row[name]) == (True, 7, expected), value


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text(), st.floats(allow_infinity=False)), min_size=20, max_size=40
    )
)
def test_encode_decode_round_trip(spark, values):
    tracks = (
        track(f"t{n}", artists=text, tempo=x) for n, (text, x) in enumerate(values)
    )
    silver_df = make_silver_df(spark, *tracks)
    decoded_df = decode_records(
        encode_records(silver_df, "p:", "id"), SILVER_TRACKS, field_names={}
    )
    assert sorted(decoded_df.select(silver_df.columns).collect()) == sorted(
        silver_df.collect()
    )


def test_encoding_writes_nulls_and_iso_timestamps(spark):
    timestamp = datetime.datetime(2020, 1, 2, 3, 4, 5, 600000)
    df = create_small_df(
        spark, [(2020, NAN, timestamp)], "year int, x double, at timestamp_ntz"
    )
    key, value = encode_records(df, "p:", "year").first()
    assert key == "p:2020"
    assert json.loads(value) == {"year": 2020, "x": None, "at": "2020-01-02T03:04:05.6"}


@pytest.mark.parametrize(
    ("condition", "argument", "expected"),
    [
        (has_prefix, "music:", {"music:a", "music:a_%\\"}),
        (has_prefix, "music:clean:", {"music:clean:a\nb"}),
        (has_prefix, "nothing", set()),
        (matches_pattern, "*:a", {"music:a", "Music:a", "music:gold:a"}),
        (matches_pattern, "music:*:a*", {"music:clean:a\nb", "music:gold:a"}),
        (matches_pattern, "*_%\\", {"music:a_%\\"}),
        (matches_pattern, "music:_", set()),
    ],
)
def test_key_filters_match_literally(spark, condition, argument, expected):
    keys = ["music:a", "Music:a", "music:a_%\\", "music:clean:a\nb", "music:gold:a"]
    filtered_df = make_records_df(spark, [(key, None) for key in keys]).where(
        condition(argument)
    )
    assert {row.record_key for row in filtered_df.collect()} == expected


def test_silver_from_records_keeps_lowest_key_and_quarantines_malformed_records(
    spark, lake
):
    entries = {
        "music:2": '{"track_id": "a", "popularity": 2}',
        "music:1": '{"track_id": "a", "popularity": 1}',
        "music:3": '{"track_id": NaN}',
        "music:4": '{"track_id": "cut',
        "music:5": "",
        "music:clean:6": '{"track_id": "b"}',
    }
    assert (
        refresh_silver_from_records(
            lake, make_records_df(spark, entries.items())
        ).row_count
        == 1
    )
    assert lake.silver.read().select("id", "popularity").collect() == [("a", 1)]
    assert lake.quarantine("store_records").read().collect() == [("music:4",)]
    assert lake.export(SILVER_EXPORT).exists() and not lake.bronze.exists()


def as_json_values(row):
    return [v.isoformat() if isinstance(v, datetime.datetime) else v for v in row]


def assert_records_match_sql(records, prefix, key_column, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    documents = [json.loads(record.record_value) for record in records]
    assert all(list(document) == columns for document in documents)
    assert [record.record_key for record in records] == [
        f"{prefix}{d[key_column]}" for d in documents
    ]
    assert_same_rows(documents, map(as_json_values, rows))


def test_silver_records_match_reference_sql(spark, small_data_dir):
    records = record_queries.keyed_json_encode(spark, small_data_dir).collect()
    assert_records_match_sql(
        records, "music:clean:", "id", small_data_dir, cleaning_sql.SILVER_CLEAN
    )


def test_gold_records_match_reference_sql(spark, small_data_dir):
    records = record_queries.gold_publish(spark, small_data_dir).collect()
    assert all(
        r.track_count == json.loads(r.record_value)["track_count"] for r in records
    )
    for name, key_column, sql in (
        ("artist_popularity", "artists", gold_sql.ARTIST_POPULARITY),
        ("genre_analysis", "genres", gold_sql.GENRE_ANALYSIS),
        ("year_trends", "release_year", gold_sql.YEAR_TRENDS),
        ("popularity_segments", "popularity_segment", gold_sql.POPULARITY_SEGMENTS),
    ):
        table_records = [record for record in records if record.table_name == name]
        assert_records_match_sql(
            table_records, f"music:gold:{name}:", key_column, small_data_dir, sql
        )
