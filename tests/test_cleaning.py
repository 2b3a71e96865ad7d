import datetime

from pyspark.sql.functions import col, desc

from tests.builders import NAN, make_raw_df, track
from tracklake.frames import create_small_df
from tracklake.functions.dates import release_year
from tracklake.operators.clean import clean_columns, clean_tracks, latest_listings
from tracklake.schemas import SILVER_TRACKS

RELEASE_YEARS = {
    2020: [
        "2020-03-05",
        "2020-3-5",
        "2020-13-45",
        "20200305",
        "2020 ",
        "2020-01-01T00:00:00",
    ],
    1999: ["1999-07", "1999-7"],
    2001: ["05-03-2001", "31-12-2001", "12/31/2001"],
    1600: ["1600-02-29"],
    1582: ["1582-10-10"],
    1850: ["1850"],
    9999: ["9999"],
    2027: ["2027?"],
    None: [
        *(
            "1850-xx",
            "9999x",
            "2028?",
            "0000",
            "0000-01-01",
            "31/12/2001",
            "30-02-2021",
        ),
        *("1700-02-29", "1850-13", "1850\n", "99", " 2020", "٢٠٢٠", "", None),
    ],
}


def test_release_year_parses_each_format_and_falls_back_to_valid_year_prefix(spark):
    expected = {text: year for year, texts in RELEASE_YEARS.items() for text in texts}
    dates = create_small_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(dates.select("text", release_year(col("text"), 2027)).collect())
        == expected
    )


def test_latest_listings_keeps_entire_last_row_regardless_of_physical_order(spark):
    raw = make_raw_df(
        spark,
        track("a", popularity=10),
        track("A", popularity=20),
        track(None),
        track("a", popularity=None, tempo=NAN),
        track(""),
    )
    for input_df in (raw, raw.orderBy(desc("row_no")).repartition(3)):
        latest_df = latest_listings(input_df).select(
            "track_id", "row_no", "popularity", "tempo"
        )
        assert set(latest_df.collect()) == {
            ("a", 3, None, None),
            ("A", 1, 20, 0.5),
            ("", 4, 50, 0.5),
        }


def test_clean_tracks_keeps_first_row_per_id(spark):
    raw = make_raw_df(
        spark, track("a", popularity=10), track("a", popularity=40), track(None)
    )
    assert clean_tracks(raw).select("id", "popularity").collect() == [("a", 10)]


def test_clean_columns_produces_silver_schema(spark):
    raw = make_raw_df(
        spark, track("a", artists="Bo, , Cy;Di, Bo, ", album_name=None, duration_ms=90)
    )
    cleaned = clean_columns(raw)
    assert cleaned.schema.simpleString() == SILVER_TRACKS.simpleString()
    row = cleaned.first()
    assert row.artists == ["Bo", "", "Cy;Di", "Bo", ""]
    assert (row.id, row.name, row.duration_min) == ("a", "Title", 0.0015)
    assert (row.release_date, row.release_year) == (datetime.datetime(2020, 1, 1), 2020)


def test_clean_tracks_is_idempotent(spark):
    cleaned = clean_tracks(
        make_raw_df(spark, track("a", artists="Ann, Bo"), track("b", artists=None))
    )
    assert sorted(clean_tracks(cleaned).collect()) == sorted(cleaned.collect())


def test_derived_columns_are_skipped_when_source_column_is_missing(spark):
    partial_df = make_raw_df(spark, track("a")).select("track_id", "popularity")
    assert clean_columns(partial_df).columns == ["track_id", "popularity", "id"]


def test_artist_separator_is_literal(spark):
    raw = make_raw_df(spark, track("a", artists="Ann|Bo, Cy"))
    assert clean_columns(raw, artist_separator="|").first().artists == ["Ann", "Bo, Cy"]
