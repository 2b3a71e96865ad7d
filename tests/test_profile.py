import numpy as np
import pyarrow as pa
import pytest

from tests.builders import NAN
from tracklake.frames import create_small_df
from tracklake.operators import profile, words


def make_single_column_df(spark, values, data_type):
    return create_small_df(spark, [(value,) for value in values], f"x {data_type}")


def test_describe_skips_missing_values_and_non_numeric_columns(spark):
    rows = [
        (1, NAN, 7.0, True),
        (2, None, None, True),
        (3, NAN, NAN, None),
        (4, None, None, None),
    ]
    df = create_small_df(
        spark, rows, "`a b` int, void double, single double, flag boolean"
    )
    assert profile.describe_numeric(df).collect() == [
        ("a b", 4, 2.5, pytest.approx(1.2909944), 1.0, 1.75, 2.5, 3.25, 4.0),
        ("void", 0, *[None] * 7),
        ("single", 1, 7.0, None, *[7.0] * 5),
    ]


def test_summary_counts_nan_but_not_empty_string_as_missing(spark):
    rows = [("", NAN), (None, None), ("a", 1.0), ("b", 2.0)]
    df = create_small_df(spark, rows, "t string, x double")
    assert profile.table_summary(df).collect() == [
        ("t", "string", 4, 2, 3, 1, 25.0),
        ("x", "double", 4, 2, 2, 2, 50.0),
    ]


def test_correlation_uses_complete_rows_and_is_null_for_constant_column(spark):
    rows = [(1.0, 6.0, 0.1), (2.0, 4.0, 0.1), (3.0, 2.0, 0.1), (9.0, 9.0, NAN)]
    df = create_small_df(spark, rows, "a double, b double, c double")
    matrix = {
        row[:2]: row[2:] for row in profile.correlation_matrix(df, "abc").collect()
    }
    assert matrix["a", "a"] == (1.0, 3)
    assert matrix["a", "b"] == matrix["b", "a"] == (pytest.approx(-1), 3)
    assert matrix["a", "c"] == matrix["c", "c"] == (None, 3)


def test_word_frequency_tokenizes_lowercases_and_filters(spark):
    genres = [
        "Hip-Hop",
        "hip hop-hop",
        "'Children's of the 80s 84",
        "RÖCK_2's",
        "84's",
        "",
        None,
    ]
    assert words.word_frequency(
        make_single_column_df(spark, genres, "string"), "x"
    ).collect() == [
        (1, "hop", 3, 1.0),
        (2, "hip", 2, pytest.approx(2 / 3)),
        *(
            (rank, word, 1, 1 / 3)
            for rank, word in enumerate(["80s", "children", "röck_2"], 3)
        ),
    ]


def test_phrase_frequency_subtracts_phrases_from_word_counts_and_merges_plurals(spark):
    genre_counts = {
        "hip-hop": 40,
        "hop": 3,
        "ballads": 20,
        "ballad": 30,
        "bass": 9,
        "bas": 2,
        "blues": 8,
    }
    genre_counts |= {"drum-and-bass": 25, "blues ballad": 1}
    df = make_single_column_df(
        spark, [genre for genre, n in genre_counts.items() for _ in range(n)], "string"
    )
    terms_df = words.phrase_frequency(df, "x").select("term", "is_phrase", "term_count")
    assert terms_df.collect() == [
        ("ballad", False, 51),
        ("hip hop", True, 40),
        ("bass", False, 34),
        ("drum", False, 25),
        ("blues", False, 9),
        ("hop", False, 3),
        ("bas", False, 2),
    ]
