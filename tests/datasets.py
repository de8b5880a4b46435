"""Small input tables for tests. All values are synthetic, and many are deliberately corrupt."""

import random
from datetime import datetime, timedelta
from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reelsift.functions.genres import GENRES
from reelsift.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")

_ALL_SCHEMAS = SCHEMAS | {
    "orders": "o_orderkey bigint, o_orderpriority string, o_orderdate timestamp"
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

BUSY_USER, BUSY_MOVIE = 7, 11
_USER_IDS = [-3, 0, 2**40, 2**63 - 1, *range(1, 36)]
_MOVIE_IDS = [-(2**62), 0, 2**33, 2**63 - 1, *range(1, 66)]
_NEW_MOVIE_IDS = list(range(5_000_000_000, 5_000_000_045))
_TITLES = [
    None,
    "",
    " Padded ",
    "Crème brûlée",
    "Twin",
    "Twin",
    'With "quotes", too',
    "Long " * 300,
]
_VALID_RATINGS = [1.0, 2.0, 2.5, 3.0, 3.25, 3.5, 4.0, 4.0, 4.5, 5.0]
_INVALID_RATINGS = [None, NAN, INF, -1.0, 0.0, 0.5, 5.5, 99.0]
_TIMESTAMPS = [
    None,
    0,
    -5,
    86_399,
    86_400,
    1_700_000_000,
    1_700_000_000,
    1_700_050_000,
    4_102_444_799,
    4_102_444_800,
]

# Requests occur at each rating timestamp and one microsecond before and after it.
_REQUEST_TIMES = [
    datetime(1970, 1, 1) + timedelta(0, ts, micros)
    for ts in _TIMESTAMPS[1:]
    for micros in (-1, 0, 1)
]

RATING_LINES = [
    "1\t2\t3\t4",
    "",
    "\t\t\t",
    " ",
    "1\t2",
    "1\t2\t3\t4\t",
    "1\t2\t3\t4\t5",
    "+1\t2\t3\t4",
    "1\t2\t1e0\t4",
    "1\t2\t.5\t4",
    "1\t2\t4.\t4",
    "1\t3\t04.50\t-7",
    "-0\t007\t5\t",
    "1\t2\t3\t4\x85",
    "1 \t2\t3\t4",
    "1\t2\tNaN\t4",
    '"1"\t2\t3\t4',
    f"{'9' * 18}\t2\t3\t4",
    f"{'9' * 19}\t2\t3\t4",
    "1\t2\t3\t4\n5\t6\t3\t4",
    "1\t2\t3\t4\r",
    "١\t2\t3\t4",
    "1\t2\t3\t4.0",
]
MOVIE_LINES = [
    "\xef\xbb\xbf12|After a byte order mark",
    "1|Crème brûlée| 1999 |||0|1",
    "",
    "|",
    "2",
    '3|"Open quote, comma||||01|2|-1',
    "4|Flag||||x",
    "five|Id",
    "|No id",
    "6|\\N|null",
    "7|Too long" + "|0" * 23,
    "8|Just right" + "|1" * 22,
    "9|Not Latin-1 €",
    "10|Two\nlines",
    "11|Next\x85line\xff\x00",
]
USER_HEADER = "user_id,age,gender,occupation,zip_code"
USER_LINES = [
    ("pipe", "1|33|F|café owner|00501"),
    ("pipe", "1|33|F|café owner|00501"),
    ("pipe", USER_HEADER),
    ("pipe", ""),
    ("pipe", "2|-1|m|a, b |Q3X"),
    ("pipe", "3|1234567890|F"),
    ("pipe", "||||"),
    ("pipe", "|||||"),
    ("comma", USER_HEADER),
    ("comma", "4,123456789,M,a|b,"),
    ("comma", USER_HEADER),
    ("comma", USER_HEADER + ","),
    ("comma", '5,1,F,"a,b",1'),
    ("comma", "6,2,F,日本,1"),
    ("comma", "7"),
    ("Comma", "8|20|F|cook|1"),
    ("", "9|20"),
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `output_dir` as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in _ALL_SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def movie(movie_id: int, title: str | None, *genres: str) -> tuple:
    """Build a row for the `movies` table."""
    return (
        movie_id,
        title,
        "07-Mar-1959",
        None,
        None,
        *(int(genre in genres) for genre in GENRES),
    )


def make_synthetic_ratings(n_users: int = 300, n_movies: int = 200) -> list[tuple]:
    """Generate `ratings` rows from biases and three latent factors, with 64-bit ids and a few invalid rows."""
    rng = np.random.default_rng(0)
    users = rng.normal(0, 0.6, (n_users, 4))
    movies = rng.normal(0, 0.6, (n_movies, 4))
    noise = rng.normal(0, 0.2, (n_users, n_movies))
    ratings = np.clip(
        3 + (users[:, :1] + movies[:, 0]) / 2 + users[:, 1:] @ movies[:, 1:].T + noise,
        1,
        5,
    )
    rated_pairs = np.argwhere(rng.random(ratings.shape) < 0.3).tolist()
    rows = [
        (user_idx << 33, -movie_idx, ratings[user_idx, movie_idx])
        for user_idx, movie_idx in rated_pairs
    ]
    return [
        (seq, *row, None)
        for seq, row in enumerate([*rows, (None, 1, 3.0), (1, None, 3.0), (1, 1, NAN)])
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with ties, duplicates, nulls and extreme ids. One user and one movie each hold a third of the rows."""
    gen = _RandomDataGenerator(seed)
    rating_lines = [
        f"{gen.user() or 1}\t{gen.randint(1, 30)}\t{gen.choice([*_VALID_RATINGS, '', 9])}\t{i}"
        for i in range(300)
    ]
    movie_lines = [
        "|".join(str(value or "") for value in gen.movie_row(gen.randint(1, 30)))
        for _ in range(50)
    ]
    # BUSY_USER has rated most of the new movies in one genre, and user 1 has rated the whole catalogue.
    heavy_user_ratings = [
        (BUSY_USER, movie_id, 4.0, 1) for movie_id in _NEW_MOVIE_IDS[:24]
    ]
    heavy_user_ratings += [(1, movie_id, 4.0, 1) for movie_id in _MOVIE_IDS]
    rating_updates = [(*gen.rating(), gen.choice([-1, 0, 1])) for _ in range(150)]
    requests = [(*gen.request(), time) for time in islice(cycle(_REQUEST_TIMES), 400)]
    singleton_candidates = [(900, "content", 1, NAN), (901, "content", 1, 2.0)]
    new_movies = [movie(movie_id, "Soon", "Drama") for movie_id in _NEW_MOVIE_IDS[:32]]
    updated_movies = [
        gen.movie_row(gen.choice(_MOVIE_IDS + _NEW_MOVIE_IDS[30:] * 4))
        for _ in range(50)
    ]
    return {
        "movies": [gen.movie_row(movie_id) for movie_id in _MOVIE_IDS],
        "users": [gen.user_row(user_id) for user_id in [*_USER_IDS[:-3], 900, 901]],
        "ratings": gen.numbered(
            [gen.rating() for _ in range(800)] + heavy_user_ratings
        ),
        "rating_updates": gen.with_retries(gen.numbered(rating_updates)),
        "movie_updates": gen.with_retries(gen.numbered(new_movies + updated_movies)),
        "requests": gen.with_retries(gen.numbered(requests)),
        "user_factors": [gen.factors(user_id) for user_id in [*_USER_IDS[2:-6], 900]],
        "movie_factors": [
            gen.factors(movie_id) for movie_id in [*_MOVIE_IDS[:-8], 800]
        ],
        "candidate_scores": [gen.candidate() for _ in range(1500)]
        + singleton_candidates,
        "rating_lines": gen.numbered(
            rating_lines[:150] + RATING_LINES + rating_lines[150:]
        ),
        "movie_lines": gen.numbered(MOVIE_LINES + movie_lines),
        "user_lines": gen.numbered(USER_LINES),
        "orders": gen.numbered([gen.order() for _ in range(200)]),
    }


class _RandomDataGenerator(random.Random):
    def user(self) -> int | None:
        return (
            BUSY_USER if self.random() < 1 / 3 else self.choice([*_USER_IDS, None, 999])
        )

    def movie(self) -> int | None:
        return (
            BUSY_MOVIE
            if self.random() < 1 / 3
            else self.choice([*_MOVIE_IDS, None, *[800] * 5])
        )

    def movie_row(self, movie_id: int) -> tuple:
        genres = [
            "Drama",
            "Comedy",
            "Action",
            "Western",
            "unknown",
            "Sci-Fi",
            "Film-Noir",
        ]
        return movie(
            movie_id,
            self.choice(_TITLES),
            *self.sample(genres, self.choice([0, 1, 1, 1, 2, 2, 4, 7, 7])),
        )

    def user_row(self, user_id: int) -> tuple:
        age = self.choice([None, -11, -1, 0, 9, 10, 999])
        gender = self.choice([None, "F", "f", "M ", "unknown"])
        return (user_id, age, gender, self.choice([None, "", "cook"]), "00501")

    def rating(self) -> tuple:
        rating = self.choice(
            _INVALID_RATINGS if self.random() < 0.15 else _VALID_RATINGS
        )
        return (self.user(), self.movie(), rating, self.choice(_TIMESTAMPS))

    def request(self) -> tuple:
        kind = self.choice(
            ["recommend", "recommend", "predict", "explain", "similar", "Recommend"]
        )
        top_n = self.choice([None, None, -1, 0, 1, 3, 12, 40, 2**31 - 1])
        method = self.choice(
            [
                None,
                "hybrid",
                "content",
                "content",
                "collaborative",
                "Hybrid",
                "content ",
                "",
            ]
        )
        return (kind, self.user(), self.movie(), top_n, method)

    def factors(self, entity_id: int) -> tuple:
        bias = self.choice([0, 0.125, -0.25, 0.5, 2, -4])
        return (entity_id, bias, [self.randint(-4, 4) / 8 for _ in range(16)])

    def candidate(self) -> tuple:
        model = self.choice(
            [
                "collaborative",
                "collaborative",
                "content",
                "content",
                "editorial",
                "Content",
            ]
        )
        edge_case_score = self.choice([None, NAN, INF, -INF, 0.0, -0.0, 1.0, 1.0])
        score = self.choice([edge_case_score, round(self.uniform(-5, 5), 2)])
        return (self.user() or 0, model, self.movie() or 0, score)

    def order(self) -> tuple:
        priority = self.choice(
            [None, "", "1-URGENT", "1-URGENT", "1-urgent", " 5-LOW", "￮", "\U0001f600"]
        )
        return (
            priority,
            self.choice([None, datetime(1995, 1, 1), datetime(1995, 1, 2)]),
        )

    def numbered(self, rows: list) -> list[tuple]:
        """Prepend a non-contiguous sequence number to each row, then shuffle the rows."""
        numbered_rows = [
            (3 * i - 10, *(row if isinstance(row, tuple) else [row]))
            for i, row in enumerate(rows)
        ]
        return self.sample(numbered_rows, len(numbered_rows))

    def with_retries(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.sample(rows, len(rows) // 5)
