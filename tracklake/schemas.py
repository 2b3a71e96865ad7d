"""Schemas of the inputs and of the bronze and silver tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The nine audio features, in feature vector order.
AUDIO_FEATURES = (
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
)

_AUDIO_FIELDS = {
    "danceability": DoubleType(),
    "energy": DoubleType(),
    "key": IntegerType(),
    "loudness": DoubleType(),
    "mode": IntegerType(),
    "speechiness": DoubleType(),
    "acousticness": DoubleType(),
    "instrumentalness": DoubleType(),
    "liveness": DoubleType(),
    "valence": DoubleType(),
    "tempo": DoubleType(),
}

_TRACK_FIELDS = {
    "track_id": StringType(),
    "artists": StringType(),
    "album_name": StringType(),
    "track_name": StringType(),
    "popularity": IntegerType(),
    "duration_ms": LongType(),
    "explicit": BooleanType(),
    **_AUDIO_FIELDS,
    "time_signature": IntegerType(),
    "track_genre": StringType(),
}

# Track attribute columns, excluding source and ingestion time metadata.
TRACK_COLUMNS = tuple(_TRACK_FIELDS)


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_TRACKS = _build_schema({"row_no": LongType(), **_TRACK_FIELDS})

SILVER_TRACKS = _build_schema(
    {
        "row_no": LongType(),
        **_TRACK_FIELDS,
        "artists": ArrayType(StringType()),
        "id": StringType(),
        "duration_min": DoubleType(),
        "release_date": TimestampNTZType(),
        "release_year": IntegerType(),
        "name": StringType(),
    }
)

DATED_TRACKS = _build_schema(
    {
        "row_no": LongType(),
        "id": StringType(),
        "name": StringType(),
        "popularity": IntegerType(),
        "duration_ms": LongType(),
        "explicit": BooleanType(),
        "artists": ArrayType(StringType()),
        "release_date": StringType(),
        **_AUDIO_FIELDS,
        "genres": ArrayType(StringType()),
    }
)

TRACK_UPDATES = _build_schema(
    {"update_id": LongType(), "fetched_at": TimestampNTZType(), **_TRACK_FIELDS}
)

SIMILAR_REQUESTS = _build_schema(
    {
        "request_id": LongType(),
        "requested_at": TimestampNTZType(),
        "track_id": StringType(),
        "n_recommendations": IntegerType(),
    }
)

LANDING_LINES = _build_schema(
    {"file_name": StringType(), "line_no": LongType(), "line": StringType()}
)

GENRE_LABELS = _build_schema({"label_id": LongType(), "track_genre": StringType()})

STORE_RECORDS = _build_schema(
    {"record_key": StringType(), "record_value": StringType()}
)

INITIAL_CENTERS = _build_schema(
    {"cluster": LongType(), **dict.fromkeys(AUDIO_FEATURES, DoubleType())}
)
