"""Test input data. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earmark.schema import SESSION_FEED, SESSIONS, TITLE_FEED, TITLES, concat_schemas

SCHEMAS = {
    "sessions": concat_schemas(SESSIONS, StructType().add("__index_level_0__", "long")),
    "titles": TITLES,
    "session_feed": SESSION_FEED,
    "title_feed": TITLE_FEED,
}
FEED_START = datetime(2025, 4, 27, 21, tzinfo=timezone.utc)


def session(
    id=1,
    user="u1",
    title="A",
    day="2025-03-03",
    hours=1.0,
    *,
    long_hours=0.0,
    platform="web",
    geo="g1",
    adult=False,
    kids=False,
    version=None,
) -> dict:
    return dict(
        zip(
            SESSIONS.names,
            (
                id,
                user,
                platform,
                day,
                version,
                adult,
                hours,
                long_hours,
                kids,
                title,
                geo,
            ),
        )
    )


def title(id="A", duration=2.0, genres="'x'", kind="Book", author="author") -> dict:
    return dict(
        zip(TITLES.names, (id, kind, f"name of {id}", duration, genres, author))
    )


def message(delivery_id: int, offset_minutes: int, row: dict) -> dict:
    return {
        "delivery_id": delivery_id,
        "sent_at": FEED_START + timedelta(minutes=offset_minutes),
        **row,
    }


def change(
    change_id: int, offset_minutes: int, row: dict, removed: bool = False
) -> dict:
    return {
        "change_id": change_id,
        "changed_at": FEED_START + timedelta(minutes=offset_minutes),
        "is_removed": removed,
        **row,
    }


def as_arrow(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the schema of one of the four input tables."""
    return spark.createDataFrame(as_arrow(table_name, rows), SCHEMAS[table_name])


def plain_frame(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so downstream jobs avoid Python worker startup."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_folder(
    data_dir: Path, sessions=(), titles=(), session_feed=(), title_feed=()
) -> str:
    """Write the input tables to ``data_dir`` as Parquet files and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in zip(SCHEMAS, (sessions, titles, session_feed, title_feed)):
        pq.write_table(as_arrow(table_name, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


TINY_SESSIONS = [
    session(1, "u1", "A", "2024-11-25", 1.0, long_hours=1.0, kids=True),
    session(2, "u1", "A", "2024-11-27", 1.5, platform="app", adult=True),
    session(3, "u1", "B", "2024-11-27", 0.5, geo="g2"),
    session(4, "u2", "C", "2024-11-26", 1.0, platform="app", geo=None, kids=True),
    session(
        5,
        "u2",
        "D",
        "2024-12-01",
        24.0,
        long_hours=24.0,
        platform=None,
        adult=None,
        kids=None,
    ),
    session(6, "u3", "A", "2024-11-26", 0.0, geo="g2"),
    session(7, None, "B", "2024-11-26", 1.0, geo="g2"),
    session(8, "u1", "A", "2024-11-28", 24.5),
    session(9, "u1", "A", "2024-11-28", None),
    session(10, "u3", "A", "2024-11-28", 1.0, long_hours=-1.0),
    session(10, "u3", "Z", "2024-11-28", 2.0, platform="app"),
]
TINY_TITLES = [
    title("A", 2.0, "'x', 'y'", "Audiobook"),
    title("B", 4.0, "'y', 'z', 'z'"),
    title("C", None, ""),
    title("D", 0.0, None, "Comicbook"),
    title("E", 8.0),
    title("F", -1.0),
]

NOV_25 = date(2024, 11, 25)
NOV_26 = date(2024, 11, 26)
NOV_27 = date(2024, 11, 27)
DEC_1 = date(2024, 12, 1)

# Expected marts for TINY_SESSIONS and TINY_TITLES, computed by hand.
TINY_MARTS = {
    "user_content_mart": [
        ("u1", "A", 2.5, 2, 1.0, 1, NOV_27, 3, 1.25),
        ("u1", "B", 0.5, 1, 0.125, 0, NOV_27, 1, 0.5),
        ("u2", "C", 1.0, 1, 0.25, 0, NOV_26, 1, 1.0),
        ("u2", "D", 24.0, 1, 1.0, 1, DEC_1, 1, 24.0),
        ("u3", "A", 0.0, 1, 0.0, 0, NOV_26, 1, 0.0),
        (None, "B", 1.0, 1, 0.25, 0, NOV_26, 1, 1.0),
    ],
    "user_genre_mart": [
        ("u1", "x", 2.5, 2, 1, 2, 1, 1),
        ("u1", "y", 3.0, 3, 1, 1, 1, 1),
        ("u1", "z", 1.0, 2, 0, 3, 0, 0),
        ("u3", "x", 0.0, 1, 0, 1, 0, 0),
        ("u3", "y", 0.0, 1, 0, 2, 0, 0),
    ],
    "user_mart": [
        ("u1", 3.0, 2, 2, 3, 0.5625, "y", "Audiobook", "app", NOV_27, 1, 1),
        ("u2", 25.0, 2, 2, None, 0.625, None, "Comicbook", None, DEC_1, 0, 1),
        ("u3", 0.0, 1, 1, 2, 0.0, "x", "Audiobook", "web", NOV_26, 0, 0),
        (None, 1.0, 1, 1, None, None, None, None, None, NOV_26, 0, 0),
    ],
    "content_mart": [
        ("A", 2, 2.5, 50.0, 2, 0.5),
        ("B", 1, 1.5, 18.75, 1, 0.25),
        ("C", 1, 1.0, 25.0, 1, 0.25),
        ("D", 1, 24.0, 100.0, 0, 0.25),
    ],
    "daily_user_mart": [
        ("u1", NOV_25, "понедельник", 1, 1.0, 1),
        ("u1", NOV_27, "среда", 2, 2.0, 2),
        ("u2", NOV_26, "вторник", 1, 1.0, 1),
        ("u2", DEC_1, "воскресенье", 1, 24.0, 1),
        ("u3", NOV_26, "вторник", 1, 0.0, 1),
        (None, NOV_26, "вторник", 1, 1.0, 1),
    ],
}

_BAD_DATES = [
    None,
    "",
    "oops",
    "03.02.2025",
    "2025-02-30",
    "2025-3-3",
    " 2025-02-01 ",
    "2025-03",
    "2025",
]
_EDGE_CASE_DATES = [
    "2025-03-31T23:40:00",
    "2025-04-13 00:00:00",
    "1969-12-31",
    "1970-01-01",
    "2038-01-19",
]
_BAD_GENRES = [
    None,
    None,
    None,
    "",
    "''",
    "'a','b'",
    "'a, b'",
    "'a', 'a'",
    "'it's'",
    "''a''",
    " ' a ' , 'b', ",
]


def messy_tables(seed: int, sessions: int = 1500) -> dict[str, list[dict]]:
    """Generate four random input tables, skewed so one user and one title each account for a third of sessions.

    Hours are multiples of 1/8, so sums are exact, ties are frequent, and total hours often equal a title's duration.
    """
    rng = random.Random(seed)
    user_ids = [None, "", "U1", *(f"u{n}" for n in range(50))]
    title_ids = [None, "", "T1", "t1 ", "ﬀ", "😀", *(f"t{n}" for n in range(70))]

    def maybe_replace(value, replacements, probability=0.1):
        return rng.choice(replacements) if rng.random() < probability else value

    def random_title(title_id):
        genres = ", ".join(
            f"'{genre}'"
            for genre in rng.sample(["a", "b", "c", "A", "ё", "ﬀ", "😀"], 2)
        )
        return title(
            title_id,
            maybe_replace(
                rng.randint(1, 12) / 2, [None, math.nan, 0.0, -0.0, -2.0], 0.2
            ),
            maybe_replace(genres, _BAD_GENRES, 0.4),
            rng.choice(["Audiobook", "Book", "book", None]),
            rng.choice([None, "", "ann", "bob", "BOB"]),
        )

    def random_session(session_id):
        user_index = maybe_replace(rng.randrange(len(user_ids)), [3], 1 / 3)
        title_id = maybe_replace(
            title_ids[(user_index // 5 * 7 + rng.randrange(8)) % len(title_ids)],
            ["t0"],
            1 / 3,
        )
        edge_case_hours = [None, math.nan, -0.125, 24.125, 24.0, 0.0, math.inf]
        return session(
            maybe_replace(session_id, [None, 5], 0.05),
            user_ids[user_index],
            maybe_replace(title_id, title_ids, 0.5 if user_index == 3 else 0.05),
            maybe_replace(
                str(date(2025, 1, 20) + timedelta(rng.randrange(98))),
                _BAD_DATES + _EDGE_CASE_DATES,
            ),
            maybe_replace(rng.randrange(12) / 8, edge_case_hours, 0.05),
            long_hours=maybe_replace(0.0, edge_case_hours, 0.05),
            platform=rng.choice(["web", "app", "App", "", None]),
            geo=rng.choice(
                [
                    "Орвельск, Вельмария",
                    "Орвельск, Вельмария",
                    "орвельск, вельмария",
                    "a/b=c",
                    "",
                    None,
                ]
            ),
            adult=rng.choice([True, False, False, None]),
            kids=rng.choice([True, False, False, None]),
            version=rng.choice([None, None, "", "unknown", "7.1"]),
        )

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def random_offset_minutes():
        return 30 * rng.randrange(150)

    unplayed_titles = [
        title(f"n{n // 2}", None, genres, author="ann")
        for n, genres in enumerate(_BAD_GENRES)
    ]
    feed_session_ids = range(sessions * 9 // 10, sessions * 11 // 10)
    return {
        "sessions": add_duplicates(
            [
                random_session(id) | {"__index_level_0__": id % 7}
                for id in range(sessions)
            ]
        ),
        "titles": add_duplicates(
            [
                random_title(title_id)
                for title_id in title_ids[:-8] + rng.sample(title_ids[:-8], 6)
            ]
        )
        + unplayed_titles,
        "session_feed": add_duplicates(
            [
                message(
                    id,
                    random_offset_minutes(),
                    random_session(rng.choice(feed_session_ids)),
                )
                for id in range(sessions // 3)
            ]
        ),
        "title_feed": [
            change(
                id,
                30 * rng.randrange(5),
                random_title(rng.choice(title_ids[:3] + title_ids[-20:])),
                rng.random() < 0.3,
            )
            for id in rng.sample(range(60), 60)
        ],
    }
