"""Builders for small test tables. All trips, tweets and sales are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from foldwise.sources.schemas import TABLES
from foldwise.sources.tables import table_path

Record = dict[str, Any]

MONDAY = datetime(2024, 1, 1)
FIRST_SALES_DAY = date(2023, 1, 2)

LEXICON = {
    "contraction": {
        "can't": "cannot",
        "don't": "do not",
        "don’t": "do not",
        "i'm": "i am",
    },
    "emoji": {"😀": "grin", "❤": "heart", "❤️‍🔥": "burning_heart", "🔥": "flame"}
    | {"#️⃣": "hash_key", "💯": "100_marks"},
    "slang": {
        "luv": "love",
        "gr8": "great",
        "lol": "laughing out loud",
        "idk": "i don't know",
    },
    "stop": dict.fromkeys("am but do no not never out the these very".split(), ""),
    "lemma": {"phones": "phone", "feet": "foot"},
}
CUE_WORDS = (
    ("awful", "broken", "rude"),
    ("today", "update", "notice"),
    ("great", "love", "happy"),
)
EDGE_CASE_TEXTS = (
    "",
    " ",
    "  padded  ",
    "!!! ???",
    'a "quoted", back\\slash\\',
    "line\nbreak\r\nand\rreturn\n",
    "no break　wide\ttab",
    "café café ﬁne ｗｏｗ ½ x² ٣٤ ミゾラン",
    "RT @bob luv these phones http://x.co/😀 awwww #win ##2",
    "I can't, I'm DON’T 'don't' gr8 gr8! #lol idk",
    "❤️‍🔥❤🔥 #️⃣ 💯😀😀",
    "great " * 4000,
)


def to_arrow(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def create_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows), TABLES[table_name])


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    path = table_path(str(data_dir), table_name)
    pq.write_table(to_arrow(table_name, rows), path)
    return path


def read_rows(data_dir: str, table_name: str) -> list[Record]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def make_trip(
    trip_id: str, offset_minutes: float, duration: int | None, **overrides: Any
) -> Record:
    return {
        "id": trip_id,
        "vendor_id": 1,
        "pickup_datetime": MONDAY + timedelta(minutes=offset_minutes),
        "passenger_count": 1,
        "pickup_longitude": 10.0,
        "pickup_latitude": 50.0,
        "dropoff_longitude": 10.0,
        "dropoff_latitude": 50.01,
        "store_and_fwd_flag": "N",
        "trip_duration": duration,
    } | overrides


def make_sale(
    series_id: int, offset_days: int, sales: float | None, **overrides: Any
) -> Record:
    sales_date = FIRST_SALES_DAY + timedelta(offset_days)
    return {
        "series_id": series_id,
        "sales_date": sales_date,
        "sales": sales,
    } | overrides


def make_lexicon_rows() -> list[Record]:
    return [
        {"kind": kind, "term": term, "replacement": replacement}
        for kind, entries in LEXICON.items()
        for term, replacement in entries.items()
    ]


def generate_trips(rng: random.Random, count: int) -> list[Record]:
    """Generate trips with distance-based durations; a third share a pickup time, a third a vendor."""
    trips = []
    for index in range(count):
        lat_delta = rng.uniform(-0.1, 0.1)
        lon_delta = rng.uniform(-0.1, 0.1)
        latitude = rng.gauss(50, 0.05)
        longitude = rng.gauss(10, 0.05)
        duration = int(
            100
            + 15_000 * abs(complex(lat_delta, 0.64 * lon_delta)) * rng.uniform(0.9, 1.1)
        )
        trips.append(
            make_trip(
                f"t{rng.getrandbits(20)}-{index}",
                rng.choice([100_000, rng.randrange(150_000), rng.randrange(150_000)]),
                duration,
                vendor_id=rng.choice([2, rng.randrange(9), rng.randrange(9)]),
                passenger_count=rng.randrange(4),
                pickup_latitude=latitude,
                pickup_longitude=longitude,
                dropoff_latitude=latitude + lat_delta,
                dropoff_longitude=longitude + lon_delta,
                store_and_fwd_flag=rng.choices(
                    ["N", "Y", "y", "Y ", ""], [40, 3, 1, 1, 1]
                )[0],
            )
        )
    return trips


def generate_tweets(rng: random.Random, count: int) -> list[Record]:
    """Generate tweets with one class cue word each; every 20th has a cue from the wrong class."""
    tweets = []
    for tweet_id in range(count):
        label = rng.choices(range(3), [3, 1, 3])[0]
        cues = CUE_WORDS[label - (tweet_id % 20 == 19)]
        words = [rng.choice(cues), *(f"w{c}x" for c in rng.choices("abcdefghij", k=4))]
        rng.shuffle(words)
        tweets.append({"id": tweet_id, "polarity": 2 * label, "text": " ".join(words)})
    return tweets


def generate_sales(rng: random.Random, num_series: int, num_days: int) -> list[Record]:
    """Generate sales series at different scales with weekend peaks, noise and missing days."""
    return [
        make_sale(
            series_id,
            day,
            float(
                round(
                    20
                    * (series_id + 1)
                    * (1.5 if day % 7 >= 5 else 1)
                    * rng.gauss(1, 0.1)
                )
            ),
            category=rng.choice(["big", "big", "Big", "small "]),
            price=2.99 if series_id == 0 else rng.choice([1.5, 2.0, 2.5]),
            holiday=0,
        )
        for series_id in range(num_series)
        for day in range(num_days)
        if rng.random() > 0.05
    ]


def make_dirty_rows(
    rng: random.Random, rows: list[Record], required_columns: Iterable[str]
) -> list[Record]:
    """Inject nulls and duplicates, repeat one row to fill a third of the table, and shuffle."""
    required = set(required_columns)
    rows = [
        {k: v for k, v in row.items() if k in required or rng.random() > 0.03}
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 20)
    rows += [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list[Record]]:
    """Build all standard tables except raw lines, with nulls, duplicates, skew and boundary values."""
    rng = random.Random(7)
    trips, tweets = generate_trips(rng, 600), generate_tweets(rng, 300)
    duration_cases = [
        make_trip(f"limit{d}", 1, d) for d in (-5, 0, 59, 60, 7200, 7201, None)
    ]
    # Each trip ends exactly when the next begins, spanning the hour skipped by daylight saving.
    consecutive_trips = [
        make_trip(f"chain{n}", 99_450 + 30 * n, 1800, vendor_id=77) for n in range(4)
    ]
    location_cases = [
        make_trip("still", 5, 300, dropoff_latitude=50.0),
        make_trip("nowhere", 6, 300, pickup_latitude=0.0, pickup_longitude=0.0),
    ]
    estimates = [
        {
            "id": row["id"],
            "model": model,
            "estimate": row["trip_duration"] + rng.gauss(0, stddev),
        }
        for row in trips[:300]
        for model, stddev in (("router", 50), ("legacy", 600))
    ] + [
        {"id": "still", "model": "once", "estimate": -2.5},
        {"id": "cancelled", "model": "router", "estimate": 9.9},
    ]
    tweets += [
        {"id": -1 - n, "polarity": 4, "text": text}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ] + [
        {"id": 900 + polarity, "polarity": polarity, "text": "odd"}
        for polarity in (-1, 1, 3)
    ]
    scores = [
        {
            "id": row["id"],
            "model": model,
            "holdout": "val" if row["id"] % 2 and row["id"] > 0 else "test",
            "logits": [
                round(rng.gauss(k == row["polarity"] / 2, 1), 3) + shift
                for k in range(3)
            ],
        }
        for row in tweets
        for model in ("lr", "svm", "gbm", "epoch1", "epoch2", "epoch3", "epoch4")
        for shift in rng.choices([0, 900], [30, 1])
    ] + [{"id": 0, "model": "tied", "holdout": "val", "logits": [1.0, 1.0, 1.0]}]
    sales = generate_sales(rng, 4, 275) + [
        make_sale(8, day, 5.0) for day in (181, 182, 260)
    ]
    sales += [make_sale(9, day, 0.0) for day in range(150, 240)] + [
        make_sale(10, -3, None)
    ]
    notices = [
        {
            "notice_id": notice_id,
            "series_id": rng.choice([0, 0, 1, 2, 99]),
            "valid_from": FIRST_SALES_DAY + timedelta(day),
            "known_at": datetime(2023, 1, 2)
            + timedelta(day, hours=12 * rng.randrange(-4, 4)),
            "price": rng.choice([1.5, 2.0]),
            "promotion": rng.randrange(2),
            "weather": rng.choice(["sun", "Rain ", ""]),
        }
        for notice_id, day in enumerate(rng.choices(range(20, 275, 3), k=300))
    ]
    points = [
        {"x": x, "y": y}
        for x in (-1e300, -450.0, 0.0, 0.5, 450.0, None)
        for y in (0, 1, 2)
    ]
    vectors = [None, [0.0] * 16, [800.0] * 16, [float(j % 5) for j in range(16)]]
    trip_key = ("id", "pickup_datetime")
    return {
        "trips": make_dirty_rows(rng, trips, trip_key)
        + duration_cases
        + consecutive_trips
        + location_cases,
        "new_trips": make_dirty_rows(rng, generate_trips(rng, 100), trip_key),
        "trip_estimates": make_dirty_rows(rng, estimates, ("id", "model")),
        "tweets": make_dirty_rows(rng, tweets[:300], ("id",)) + tweets[300:],
        "tweet_scores": make_dirty_rows(rng, scores[:2100], ("id", "model", "holdout"))
        + scores[2100:],
        "tweet_embeddings": [
            {"id": n, "embedding": vector} for n, vector in enumerate(vectors)
        ],
        "lexicon": make_lexicon_rows(),
        "daily_sales": make_dirty_rows(rng, sales, ("series_id", "sales_date")),
        "sales_notices": make_dirty_rows(
            rng, notices, ("notice_id", "series_id", "valid_from", "known_at")
        ),
        "logit_points": [{"id": n} | point for n, point in enumerate(points)],
    }
