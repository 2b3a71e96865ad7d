import csv
import datetime
import itertools
from pathlib import Path

import pytest

from tracklake.frames import create_small_df
from tracklake.sources import exports

EDGE_CASE_TEXTS = [
    *(
        "".join(text)
        for n in range(1, 5)
        for text in itertools.product('a",\\\n\r ', repeat=n)
    ),
    *("None", "#1", "\ttab\t", "é🎵", "\x00", "\ufeff", "\uffff", "x" * 100_000),
]


@pytest.fixture(scope="module")
def awkward(spark):
    timestamp = datetime.datetime(1999, 12, 31, 23, 59, 59, 123456)
    rows = [
        (t, n, n / 7e9, [t, ""], timestamp, t) for n, t in enumerate(EDGE_CASE_TEXTS)
    ]
    return create_small_df(
        spark,
        [*rows, (None, -1, None, None, None, None)],
        "first string, n long, x double, list array<string>, at timestamp_ntz, last string",
    )


def collect_sorted(df):
    return sorted(df.collect(), key=lambda row: row.n)


def test_csv_export_round_trips(spark, lake, awkward):
    path = exports.export_csv(awkward, lake.export("t"))
    assert collect_sorted(
        exports.read_csv_export(spark, path, awkward.schema)
    ) == collect_sorted(awkward)


def test_csv_export_is_readable_by_other_tools(lake, awkward):
    texts = []
    for part_file in Path(exports.export_csv(awkward, lake.export("t"))).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            texts += [row["last"] for row in csv.DictReader(file, strict=True)]
    assert sorted(texts) == sorted(["", *EDGE_CASE_TEXTS])


def test_json_export_round_trips(spark, lake, awkward):
    df = awkward.fillna("", "last")
    path = exports.export_json(df, lake.export("t"))
    assert collect_sorted(
        exports.read_json_export(spark, path, df.schema)
    ) == collect_sorted(df)


def test_fixed_path_export_replaces_output_without_data_loss(spark, tmp_path):
    folder = exports.FixedPathFolder(spark, str(tmp_path / "out"))
    for row_count in (5, 2):
        assert exports.export_csv(spark.range(row_count), folder) == str(
            tmp_path / "out"
        )
    with pytest.raises(Exception, match="stop"):
        exports.export_csv(
            spark.range(1).selectExpr("string(raise_error('stop')) AS id"), folder
        )
    assert spark.read.csv(folder.path, header=True).count() == 2
    assert spark.read.csv(f"{folder.path}.versions/*", header=True).count() == 5
    folder.withdraw()
    assert not (tmp_path / "out").exists()
    with pytest.raises(FileExistsError):
        exports.export_csv(
            spark.range(1), exports.FixedPathFolder(spark, str(tmp_path))
        )
