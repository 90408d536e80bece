"""A small dataset of edge-case rows. All of it is synthetic, including the malformed CSV lines.

Users 1 and 2 have rated most movies, and nearly everyone has rated movies 11 and 24.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelkin.queries.folder import TABLES

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
FEED_START = 1_735_689_600
YEAR_END = 1_640_995_199
DAY = 86_400
BYTE_ORDER_MARK = "\ufeff"

USERS = [*range(3, 50), 0, -7, 5_000_000_001, LARGEST]
MOVIES = [11, 24, *range(100, 170), -3, 5_000_000_002]
UNLISTED_MOVIES = [9, 999]
GENRES = ["Quest", "Farce", "Heist", "Fable", "farce", "Fable ", "Épopée"]
EDGE_CASE_GENRE_LISTS = [
    None,
    "",
    "|",
    "Quest||Farce|",
    "Heist|Heist|Quest",
    "(no genres listed)",
]
EDGE_CASE_TITLES = [
    None,
    "",
    'The "Quoted", One (1999)',
    "Back\\slash ",
    "Cafe\u0301 映画",
]

MALFORMED_RATING_LINES = {
    "1,2,3.0": "bad_shape",
    "1;2;3.0;4": "bad_shape",
    "1,2,3.0,4,": "bad_shape",
    "\t": "bad_shape",
    ",2,3.0,4": "bad_id",
    "-1,2,3.0,4": "bad_id",
    '"1",2,3.0,4': "bad_id",
    "1,1234567890123456789,3.0,4": "bad_id",
    "١,2,3.0,4": "bad_id",
    " userId,movieId,rating,timestamp": "bad_id",
    "1,2,3.7,4": "bad_rating",
    "1,2,0,4": "bad_rating",
    "1,2,5.5,4": "bad_rating",
    "1,2,.5,4": "bad_rating",
    "1,2,4.,4": "bad_rating",
    "1,2,NaN,4": "bad_rating",
    "1,2,0000000000000000004,4": "bad_rating",
    "1,2,3.0,2020-01-01": "bad_ts",
    "1,2,3.0,4\r\r": "bad_ts",
}
MALFORMED_MOVIE_LINES = {
    "1,Comma, Unquoted,Quest": "bad_shape",
    '1,"Unclosed,Quest': "bad_shape",
    '1,In"side,Quest': "bad_shape",
    '1, "Padded",Quest': "bad_shape",
    "1,Short": "bad_shape",
    "m1,Title,Quest": "bad_id",
    " 1,Title,Quest": "bad_id",
    ",Title,Quest": "bad_id",
}


def moment(epoch_seconds):
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def _random_rating(rng):
    return rng.randint(1, 10) / 2


def _generate_ratings(rng):
    histories = {1: MOVIES[:68] + UNLISTED_MOVIES, 2: MOVIES[:2] + MOVIES[25:]}
    for user in USERS:
        popular_movies = [
            movie
            for movie, probability in ((11, 0.95), (24, 0.7))
            if rng.random() < probability
        ]
        histories[user] = popular_movies + rng.sample(
            MOVIES[2:] + UNLISTED_MOVIES, rng.choice([0, 1, 2, 5, 12])
        )
    rows = [
        (
            user,
            movie,
            _random_rating(rng),
            rng.choice([None, 0, rng.randint(1_500_000_000, 1_700_000_000), YEAR_END]),
        )
        for user, movies in histories.items()
        for movie in movies
    ]
    rows += rng.sample(rows, 20) + [rows[0]] * 150
    rows += [
        (user, movie, _random_rating(rng), ts)
        for user, movie, _, ts in rng.sample(rows, 20)
    ]
    rows += [(60, movie, 3.0, 5) for movie in MOVIES[:6]]
    rows += [(61, movie, _random_rating(rng), 5) for movie in range(900, 906)]
    rows += [
        (62, 11, rating, 9) for rating in (None, 0.0, -1.0, 3.7, 10.0, float("nan"))
    ]
    rows += [
        (None, 11, 4.0, 1),
        (3, None, 4.0, 1),
        (None, None, None, None),
        (3, 11, 3.7, LARGEST),
        (4, 100, 2.0, -5),
    ]
    return rows


def _generate_feed(rng, rating_log):
    rows = []
    for _ in range(160):
        arrival_ts = FEED_START + rng.randint(0, 12 * DAY)
        delay = rng.choice([0, 30, DAY, 7 * DAY, 7 * DAY + 1, -1])
        user = rng.choice([1, 1, 3, 4, 5, 6, 62, 70, 71, 72, 73])
        movie = rng.choice(MOVIES[:30] + UNLISTED_MOVIES + [-3, 11, 11, 24])
        rows.append(
            (
                user,
                movie,
                _random_rating(rng),
                arrival_ts - delay,
                moment(arrival_ts + rng.choice([0, 0, 0.5])),
            )
        )
    rows += [(*row[:4], row[4] + timedelta(hours=3)) for row in rows[:10]] + rows[10:15]
    edge_cases = [
        *rng.sample(rating_log, 15),
        (7, 11, 0.0, FEED_START),
        (None, 11, 4.0, FEED_START),
        (8, 101, 4.5, None),
    ]
    edge_cases += [
        (74, 11, 4.0, LARGEST),
        (74, 24, 4.0, SMALLEST),
        (60, 11, 3.0, FEED_START),
    ]
    return rows + [(*row, moment(FEED_START + DAY)) for row in edge_cases]


def _generate_requests(rng, feed):
    requests = [
        (user, movie, moment(ts - delay + 0.25))
        for (user, movie, _, ts, _), delay in zip(
            feed[:60], [0, 1, DAY, DAY + 1, -1, 4_000] * 10
        )
    ]
    for _ in range(80):
        user, movie = rng.choice([None, 1, 60, 61, 404, *USERS[:9]]), rng.choice(
            [None, None, 999, *MOVIES[:9]]
        )
        requests.append((user, movie, moment(FEED_START + rng.randint(0, 12 * DAY))))
    requests += [(74, 11, moment(FEED_START)), (74, 24, moment(FEED_START))]
    requests += [(user, None, moment(FEED_START)) for user in (None, 404, 70, 3)]
    requests += [(user, None, moment(FEED_START + 12 * DAY)) for user in (70, 3)]
    rows = [(request_id, *request) for request_id, request in enumerate(requests)]
    return rows + rows[::9]


def _generate_lines(rng, header, texts):
    rng.shuffle(texts)
    files = {
        "a.csv": [header, *texts[::2], "", "   "],
        "b.csv": [f"{line}\r" for line in (BYTE_ORDER_MARK + header, *texts[1::2], "")],
        "empty.csv": [header],
    }
    file_lines = [(name, text) for name, lines in files.items() for text in lines]
    return [(line_id, *line) for line_id, line in enumerate(file_lines, 1)]


def _quote_csv_field(text):
    return '"' + (text or "").replace('"', '""') + '"'


def generate_tables():
    rng = random.Random(7)
    rating_log = _generate_ratings(rng)
    feed = _generate_feed(rng, rating_log)
    genre_lists = EDGE_CASE_GENRE_LISTS + [
        "|".join(rng.sample(GENRES, rng.randint(1, 3))) for _ in MOVIES
    ]
    titles = EDGE_CASE_TITLES + [f"Movie {movie} (2001)" for movie in MOVIES]
    movies = list(zip([*MOVIES, 777], titles, genre_lists))
    tags = [
        "funny",
        " Funny ",
        "slow  burn",
        "SLOW BURN",
        "",
        "  ",
        None,
        "ÉPIQUE",
        "ΟΔΟΣ",
        "İyi",
        "long " * 300,
        "z",
    ]
    rating_texts = [
        ",".join("" if value is None else str(value) for value in row)
        for row in rating_log
    ]
    rating_texts += [" 003 , 0105 , 4 , ", "4,106,04.500,7", *MALFORMED_RATING_LINES]
    movie_texts = [
        f"{movie},{_quote_csv_field(title)},{genres or ''}"
        for movie, title, genres in movies[:60]
    ]
    movie_texts += [
        '"100","Renamed",""',
        "100,Renamed Again,Quest",
        "888,New,Farce",
        *MALFORMED_MOVIE_LINES,
    ]
    cohort_ranges = [
        (1, 9),
        (1, 9),
        (5, 20),
        (9, 1),
        (None, 5),
        (5, None),
        (51, 59),
        (60, 60),
        (-9, 3),
        (SMALLEST, LARGEST),
    ]
    return {
        "ratings": rating_log,
        "new_ratings": feed,
        "movies": movies,
        "movie_tags": [
            (
                rng.choice([None, *USERS[:8]]),
                rng.choice([None, 999, *MOVIES[:5]]),
                rng.choice(tags),
                None,
            )
            for _ in range(300)
        ],
        "rec_requests": _generate_requests(rng, feed),
        "cohorts": [
            (cohort_id, *bounds) for cohort_id, bounds in enumerate(cohort_ranges, -1)
        ],
        "rating_lines": _generate_lines(
            rng, "userId,movieId,rating,timestamp", rating_texts
        ),
        "movie_lines": _generate_lines(rng, "movieId,title,genres", movie_texts),
    }


def write_rows(path, table_name, rows):
    schema = to_arrow_schema(TABLES[table_name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir, rows_by_table):
    """Write every table to ``data_dir``; tables missing from ``rows_by_table`` are written empty."""
    for name in TABLES:
        write_rows(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)
