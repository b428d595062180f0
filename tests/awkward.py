"""Synthetic tables with unique keys and edge-case values for every column type."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.building import MONDAY, make_response

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# "Zoë" appears both precomposed (NFC) and with a combining mark (NFD).
NAMES = ["", " ", "Ann Ode", "ann  ode ", "Zoë", "Zoë", "Юна", 'O\'Hara|"x"', "𝒜da"]
NAMES += [f"Person {number}" for number in range(100)]
GENRES = ["Drama", "drama", "", "Crime", "A,B", "War "]
TITLES = [None, "", "Night Ferry to Ombrelk", "Twin", "twin"] + [
    f"Film {n}" for n in range(12)
]
OVERVIEWS = [
    None,
    "",
    "42",
    "A ship\nsinks.",
    'The "SHIP" \\ été rises',
    "a b a",
    "ship thief",
]

EDGE_CASE_NUMBERS = {
    "list_rank": ["+7", " 007 ", "-3", "#12", "", "1.0", "2147483648", "5\n", "٣"],
    "released_year": ["PG", "2000.0", "2e3", "1999.5", " 2001 ", "", "1e10", "-5"],
    "runtime": ["90", "90 h", "95min", " 90 min", "", "-1 min", "99999999999 min"],
    "user_rating": [
        "8.25",
        "-8.25",
        "9.95",
        "10.0",
        "75e-1",
        "7,4",
        "NaN",
        ".5",
        "1.0",
        "11",
    ],
    "meta_score": ["n/a", "68.0", "12.5", "1e2", "1d", "2147483647", "-2147483648"],
    "no_of_votes": ["1,200", "0", "1e3", "2147483648", "Infinity", "7."],
    "gross": [
        "1,2,3",
        "$900",
        "",
        ",",
        "2,147,483,647",
        "2,147,483,648",
        " -4 ",
        "1.5",
    ],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = _EdgeCaseGenerator(seed)
    title_ids = [-5, 0, *range(1, 140), 2**40]
    readings = [rng.reading(index * 3, title_ids) for index in range(600)]
    casts = {
        (title_id, rng.hot(range(1, 25)))
        for title_id in title_ids[5:]
        for _ in range(4)
    }
    large_casts = {
        (title_id, star_id)
        for title_id in range(20, 32)
        for star_id in range(3, 3 + title_id % 3 + 7)
    }
    oversized_casts = {(40, star_id) for star_id in range(20, 100)} | {
        (41, star_id) for star_id in range(30, 112)
    }
    return {
        "api_responses": rng.responses(),
        "raw_media": [(position * 7 - 30, rng.payload()) for position in range(300)]
        + [(2**41, None)],
        "ingestion_log": [
            (load_id, rng.maybe("poll"), rng.maybe(rng.time()), rng.maybe(load_id * 4))
            for load_id in (1, 2, 3, 5, 8, 9, 40)
        ],
        "rank_readings": readings + rng.sample(readings, 60),
        "stored_media": [rng.title(title_id) for title_id in title_ids],
        "stored_directors": list(enumerate(NAMES[:10], 1)),
        "stored_stars": list(enumerate(NAMES[2:104], 1)),
        "stored_certificates": [(1, ""), (2, "U"), (3, "unused")],
        "stored_genres": list(enumerate(GENRES[:5], 1)),
        "stored_media_stars": sorted(
            casts | large_casts | oversized_casts | {(999, 1), (998, 500)}
        ),
        "stored_media_genres": sorted(
            {(rng.choice([999, *title_ids]), rng.hot(range(1, 8))) for _ in range(260)}
        ),
    }


class _EdgeCaseGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def hot(self, values):
        """Simulate a hot key: return the first value a third of the time, else a random one."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def integer(self, typical_values):
        use_extreme = self.random() < 0.06
        return self.maybe(
            self.choice(
                [INT_MIN + 10, INT_MAX, 0, -13] if use_extreme else typical_values
            )
        )

    def rating(self):
        return self.maybe(
            Decimal(self.hot([76, 77, 59, 60, 99, 0, -76, -77, -99])) / 10
        )

    def time(self):
        if self.random() < 0.02:
            return datetime(1969, 12, 28, 23, 59, 59, 999999, tzinfo=UTC)
        return MONDAY + timedelta(
            days=self.choice([0, 0, 1, 6, 7, 13, 28]),
            minutes=self.choice([0, 30, 60, 61, 90, 120, 1439]),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def title(self, title_id):
        return (
            title_id,
            self.integer(range(1, 50)),
            self.choice(TITLES),
            self.integer([1990, 1995, 1999, 2000, 2000, 2001, 2007]),
            self.maybe(f"p{self.hot(range(60))}"),
            self.maybe(self.choice([1, 2, 4, 2**63 - 1])),
            self.integer(range(90, 94)),
            self.rating(),
            self.choice(OVERVIEWS),
            self.integer(range(79, 83)),
            self.maybe(self.hot([3, *range(1, 13)])),
            self.integer([25_000, 50_000, 7]),
            self.integer([100, 101, 203, 65_535, 65_536, 900_000_001]),
        )

    def reading(self, reading_id, title_ids):
        return (
            reading_id,
            self.hot(range(1, 11)),
            self.maybe(self.hot([*title_ids[4:16], 999])),
            self.maybe(self.time()),
            self.integer([1, 50, 51, 100]),
            self.rating(),
            self.integer([10, 11, 500]),
        )

    def payload(self):
        record = {
            "list_rank": str(self.randrange(200)),
            "series_title": self.hot(TITLES),
            "released_year": self.choice(["1995", "2000", "2001", "2024"]),
            "poster_link": self.choice(["", f"p{self.randrange(400)}"]),
            "certificate": self.choice(["", "U", "u", "R"]),
            "runtime": f"{self.randrange(90, 94)} min",
            "genre": ", ".join(self.choices(GENRES, k=self.randint(1, 3))),
            "user_rating": self.choice(["7.6", "7.7", "9.9"]),
            "overview": self.choice(OVERVIEWS),
            "meta_score": str(self.randrange(79, 83)),
            "director": self.hot(NAMES[:15]),
            "no_of_votes": str(self.choice([25_000, 7])),
            "gross": f"{self.choice([100, 101, 2_000_000_000]):,}",
            **{
                f"star{slot}": self.choice(NAMES[:25] + NAMES[-2:])
                for slot in (1, 2, 3, 4)
            },
        }
        for field, edge_cases in EDGE_CASE_NUMBERS.items():
            if self.random() < 0.12:
                record[field] = self.choice(edge_cases)
        return {
            field: self.maybe(value)
            for field, value in record.items()
            if self.random() > 0.02
        }

    def responses(self):
        batches = [[self.payload() for _ in range(size)] for size in (3, 0, 60, 1, 20)]
        valid = [
            make_response(50 - 9 * index, batch)
            for index, batch in enumerate(batches * 2)
        ]
        # Deliberately malformed response bodies.
        bodies = [
            None,
            "",
            "<html>",
            valid[0][3][:-9],
            "[]",
            '{"result": "x"}',
            '{"result": [1]}',
        ]
        malformed = [
            (100 + index, None, 200, body) for index, body in enumerate(bodies)
        ]
        return [
            *valid,
            *malformed,
            make_response(98, batches[0], 400),
            make_response(99, batches[0], None),
        ]
