"""Tests for readers and writers. All records, including the malformed ones, are synthetic."""

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from foldwise.sources import schemas
from foldwise.sources.keyed_table import MIN_MERGED_SEGMENTS, KeyedTable
from foldwise.sources.tables import (
    MissingColumnsError,
    TweetCsv,
    read_trips,
    read_tweets,
)
from foldwise.sources.trip_csv import load_trip_lines, trip_csv_load
from tests.tables import read_rows, create_table_df, to_arrow, make_trip, write_table

HEADER = ",pickup_datetime,id,passenger_count,pickup_latitude,id"
TRIP_LINES = {
    "0,2024-03-10 02:30:00,a,1,-1.5e-3,ignored": "ok",
    '1,"2024-02-29 09:05:00"," b,""c""","",7,': "ok",
    "": "malformed",
    "2,2024-03-14 09:05:00,a,1,1": "malformed",
    '3,2024-03-14 09:05:00,a"b,1,1,': "malformed",
    '4,2024-03-14 09:05:00,"a"b,1,1,': "malformed",
    '5,2024-03-14 09:05:00,a,1,1,"': "malformed",
    HEADER: "header",
    '6,2024-03-14 09:05:00,"",junk,1,x': "missing",
    "7,,a,1,1,": "missing",
    "8,2023-02-29 09:05:00,a,1,1,": "bad_value",
    "9,2024-03-14T09:05:00,a,1,1,": "bad_value",
    "10,2024-03-14 24:00:00,a,1,1,": "bad_value",
    "11,2024-03-14 23:59:60,a,1,1,": "bad_value",
    "12,2024-03-14 09:05:00,a,2147483648,1,": "bad_value",
    "13,2024-03-14 09:05:00,a, 1,1,": "bad_value",
    "14,2024-03-14 09:05:00,a,+1,1,": "bad_value",
    "15,2024-03-14 09:05:00,a,1,1e999,": "bad_value",
    "16,2024-03-14 09:05:00,a,1,NaN,": "bad_value",
}
TWEET_LINES = {
    b'"4","7",,q,u," caf\xe9, ""so"" \\ \x85"': "ok",
    b'0,-9223372036854775808,d,q,u,"' + b'x""' * 20_000 + b'"': "ok",
    b"": "malformed",
    b"4,1,d,q,u,one,two": "malformed",
    b'4,1,d,q,u,"cut off': "malformed",
    b'4,1,d,q,u,"closed"\x85': "malformed",
    b"polarity,id,date,query,user,text": "header",
    b"4,,d,q,u,t": "bad_number",
    b"4.0,1,d,q,u,t": "bad_number",
    b"4,9223372036854775808,d,q,u,t": "bad_number",
    b",1,d,q,u,t": "unusable",
    b"4294967296,1,d,q,u,t": "unusable",
    b'4,1,d,q,u,""': "unusable",
}


def make_raw_line_rows(file_name, column, lines, start=1):
    return [
        {"file_name": file_name, "line_no": line_no, column: line}
        for line_no, line in enumerate(lines, start)
    ]


def test_trip_lines_are_loaded_or_quarantined(spark, tmp_path):
    lines = make_raw_line_rows("a.csv", "raw_line", [HEADER, *TRIP_LINES])
    lines += make_raw_line_rows(
        "no_header.csv", "raw_line", ["x,2024-03-14 09:05:00"], start=2
    )
    lines += make_raw_line_rows(
        "quote.csv", "raw_line", ['id,"pickup_datetime', "x,2024-03-14 09:05:00"]
    )
    result = load_trip_lines(
        create_table_df(spark, "trip_csv_lines", lines), str(tmp_path)
    )
    rows = result.orderBy("file_name", "line_no").collect()

    assert [row.status for row in rows] == [
        *TRIP_LINES.values(),
        "malformed",
        "malformed",
    ]
    assert [
        (r.id, r.pickup_datetime, r.passenger_count, r.pickup_latitude)
        for r in rows[:2]
    ] == [
        ("a", datetime(2024, 3, 10, 2, 30), 1, -0.0015),
        (' b,"c"', datetime(2024, 2, 29, 9, 5), None, 7.0),
    ]
    assert {value for row in rows[2:] for value in row[3:]} == {None}
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).where(
        "file_name = 'a.csv'"
    )
    rejected_lines = {
        line: status for line, status in TRIP_LINES.items() if status != "ok"
    }
    assert dict(quarantine_df.select("raw_line", "status").collect()) == rejected_lines


def test_trip_csv_load_matches_stdlib_csv_reader(spark, medium_data):
    fields_by_line = {
        (line["file_name"], line["line_no"]): next(csv.reader([line["raw_line"]]))
        for line in read_rows(medium_data, "trip_csv_lines")
    }
    rows = trip_csv_load(spark, medium_data).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        key for key in fields_by_line if key[1] > 1
    )
    valid_rows = [row for row in rows if row.status == "ok"]
    assert len(valid_rows) > 0.9 * len(rows)
    parsers = {"string": str, "double": float, "timestamp_ntz": datetime.fromisoformat}
    for row in valid_rows:
        record = dict(
            zip(fields_by_line[row.file_name, 1], fields_by_line[row[:2]], strict=True)
        )
        for field in schemas.TRIPS:
            text = record.get(field.name)
            parse = parsers.get(field.dataType.simpleString(), int)
            assert row[field.name] == (parse(text) if text else None)


@pytest.mark.parametrize("index", [True, False])
def test_trip_csv_is_read_by_header_name(spark, tmp_path, index):
    trips = [make_trip("a", 0, 100), make_trip("b,", 1, 200)]
    path = str(tmp_path / "trips.csv")
    to_arrow("trips", trips).to_pandas().iloc[:, ::-1].to_csv(path, index=index)
    assert (
        read_trips(spark, path).collect()
        == create_table_df(spark, "trips", trips).collect()
    )


def test_nan_is_read_as_null(spark, tmp_path):
    path = write_table(
        tmp_path, "trips", [make_trip("a", 0, 100, pickup_latitude=float("nan"))]
    )
    assert read_trips(spark, path).first().pickup_latitude is None


def test_missing_columns_error_lists_column_names(spark, tmp_path):
    path = str(tmp_path / "trips")
    create_table_df(spark, "new_trips", [make_trip("a", 0, None)]).write.parquet(path)
    assert read_trips(spark, path, need_duration=False).schema == schemas.NEW_TRIPS
    with pytest.raises(MissingColumnsError, match="trip_duration"):
        read_trips(spark, path)
    with pytest.raises(MissingColumnsError, match="'polarity', 'text'"):
        read_tweets(spark, path)


def test_tweet_csv_is_read_by_position_or_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'"4","7","d","q","u","caf\xe9, ""so"" \\"\n')
    (tmp_path / "b.csv").write_text('text,id,polarity\n"😀\n!",8,0\n', encoding="utf-8")
    (tmp_path / "c.csv").write_text("4,7,d,q,u\n")
    headerless_df = read_tweets(spark, str(tmp_path / "a.csv"))
    assert headerless_df.collect() == [(7, 4, "d", "q", "u", 'café, "so" \\')]
    header_format = TweetCsv(header=True, encoding="UTF-8", multiline=True)
    assert read_tweets(spark, str(tmp_path / "b.csv"), header_format).collect() == [
        (8, 0, "😀\n!")
    ]
    with pytest.raises(MissingColumnsError, match="'text'"):
        read_tweets(spark, str(tmp_path / "c.csv"))


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_integer_columns_accept_whole_number_floats(spark, tmp_path, suffix):
    def round_trip(passenger_counts):
        path = str(tmp_path / f"{passenger_counts[0]}.{suffix}")
        trips_pdf = to_arrow(
            "trips", [make_trip("a", 0, 100), make_trip("b", 1, None)]
        ).to_pandas()
        getattr(trips_pdf.assign(passenger_count=passenger_counts), f"to_{suffix}")(
            path
        )
        return (
            read_trips(spark, path).select("passenger_count", "trip_duration").collect()
        )

    assert round_trip([10.0, None]) == [(10, 100), (None, None)]
    with pytest.raises(PySparkException, match="10.5"):
        round_trip([10.5, None])


@pytest.fixture
def keyed(spark, tmp_path):
    schema = StructType.fromDDL("key bigint, version int")
    table = KeyedTable(spark, str(tmp_path / "table"), schema, ["key"])
    table.upsert(create_versioned_df(spark, 1, 1, 4))
    return table


def create_versioned_df(spark, version, *range_args):
    return (
        spark.range(*range_args, numPartitions=1)
        .toDF("key")
        .withColumn("version", lit(version))
    )


def count_rows_on_disk(table):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(table.path).rglob("*.parquet")
    )


def test_upsert_writes_only_changed_rows(spark, keyed):
    keyed.upsert(create_versioned_df(spark, 1, 50_000))
    initial_row_count = count_rows_on_disk(keyed)
    keyed.upsert(create_versioned_df(spark, 0, 0, 50_000, 500))
    assert count_rows_on_disk(keyed) - initial_row_count == 100
    assert dict(keyed.read().groupBy("version").count().collect()) == {
        0: 100,
        1: 49_900,
    }


def test_upsert_with_newest_by_keeps_latest_version(spark, keyed):
    versioned_table = replace(keyed, newest_by=["version"])
    versioned_table.upsert(
        spark.createDataFrame([(1, 0), (2, 3), (2, 2)], keyed.schema)
    )
    assert sorted(versioned_table.read().collect()) == [(1, 1), (2, 3), (3, 1)]


def test_small_segments_are_merged_without_rewriting_large_segment(spark, keyed):
    keyed.upsert(create_versioned_df(spark, 1, 1000))
    keyed.compact()
    [large_segment] = keyed.segments()
    for version in range(2, 20):
        keyed.upsert(create_versioned_df(spark, version, version, version + 2))
    assert (
        keyed.segments()[0] == large_segment
        and len(keyed.segments()) < MIN_MERGED_SEGMENTS
    )
    assert count_rows_on_disk(keyed) < 1100
    updated_versions = {key: min(key, 19) for key in range(2, 21)}
    assert (
        dict(keyed.read().collect()) == dict.fromkeys(range(1000), 1) | updated_versions
    )


def test_write_interrupted_before_commit_leaves_table_unchanged(
    spark, keyed, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    keyed.upsert(create_versioned_df(spark, 3, 1, 2))
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_commit", fail_commit)
        for write in (
            keyed.compact,
            lambda: keyed.upsert(create_versioned_df(spark, 9, 1, 4)),
        ):
            with pytest.raises(InterruptedError):
                write()
    reopened_table = replace(keyed)
    reopened_table.upsert(create_versioned_df(spark, 2, 2, 3))
    assert sorted(reopened_table.read().collect()) == [(1, 3), (2, 2), (3, 1)]
