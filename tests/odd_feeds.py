"""Generators for small feeds that cover the edge cases their schemas allow.

All data is synthetic, including the deliberately malformed messages.
"""

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from tarnview.jobs.tables import CUSTOMERS_SPEC
from tarnview.sources.feeds import SCHEMAS
from tests.support import to_arrow_table, at

ALL_SCHEMAS = {
    **SCHEMAS,
    "customer_snapshot": CUSTOMERS_SPEC.schema,
    "view_commits": "commit_id bigint, committed_at timestamp",
    "view_consumers": "consumer_name string, next_commit bigint",
    "customer": "c_custkey bigint, c_nationkey int",
    "nation": "n_nationkey int, n_name string",
}

HOT_ID = 7
IDS = [HOT_ID] * 8 + [-3, 0, 5, 10, 2**40, 2**63 - 1, *range(11, 21)]
LONG_COUNTRY_PREFIX = "United Provinces of the Northern "
COUNTRIES = [
    "Arvia",
    "Arvia",
    "arvia",
    "Arvia ",
    "",
    "é",
    "é",
    "￮",
    "\U0001f30d",
    'a/"b"',
]
COUNTRIES += [LONG_COUNTRY_PREFIX + "Hills", LONG_COUNTRY_PREFIX + "Lakes"]
WORDS = [None, " ", "w" * 500, *COUNTRIES]
ROW_KINDS = ["+I"] * 8 + ["+U", "-U", "-D"]
TOTALS = [None, None, 0, -5, 10, 250, 2**31 - 1, -(2**31)]
# Timestamps at which plans split the feeds, plus one microsecond on either side.
BOUNDARY_TIMESTAMPS = [
    at(seconds + offset)
    for seconds in (0, 600, 900, 1800, 2700, 3600)
    for offset in (-1e-6, 0, 1e-6)
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1]",
    "no json",
    '{"op":"c"',
    '{"total":1} trailing',
    '{"total":1}{"total":2}',
]
EDGE_CASE_NUMBERS = [None, "7", 7.5, 7.0, True, [7], {"n": 7}, 2**31, 2**63, -(2**63)]


def write_odd_feeds(folder, seed=0):
    _write_tables(folder, _EdgeCaseFeedGenerator(random.Random(seed)).tables())
    return str(folder)


def write_empty_feeds(folder):
    _write_tables(folder, dict.fromkeys(ALL_SCHEMAS, []))
    return str(folder)


def _write_tables(folder, tables):
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(rows, ALL_SCHEMAS[name]), folder / f"{name}.parquet"
        )


class _EdgeCaseFeedGenerator:
    def __init__(self, rng):
        self.rng = rng
        self.pick = rng.choice

    def tables(self):
        pick, rng = self.pick, self.rng
        prices = [
            None,
            float("nan"),
            float("inf"),
            -0.5,
            12.99,
            2.0**31,
            2.0**31 - 0.5,
            -(2.0**31) - 0.5,
            1e300,
        ]
        return {
            "customer_snapshot": [
                (key, *self.customer())
                for key in sorted(set(IDS))
                if rng.random() < 0.7
            ],
            "customer_binlog": self.redelivered(self.events()),
            "customer_writes": self.redelivered(
                [
                    (
                        3 * seq,
                        pick([None, 99, *IDS[:16]]),
                        *self.customer(overlong=True),
                        self.moment(),
                    )
                    for seq in range(60)
                ]
            ),
            "customer_messages": self.messages(self.envelope),
            "order_feed": self.redelivered(
                [
                    (
                        pick([None, 1, 2]),
                        pick(TOTALS),
                        pick([None, 99, *IDS]),
                        self.moment(),
                    )
                    for _ in range(500)
                ]
            ),
            "order_messages": self.messages(self.order),
            # Writes may reference versions missing from view_commits, and commit times need not be monotonic.
            "view_writes": [
                (
                    seq,
                    rng.randint(0, 271),
                    pick(ROW_KINDS),
                    pick(COUNTRIES),
                    pick(TOTALS),
                    pick([None, 1]),
                )
                for seq in range(700)
            ],
            "view_commits": [
                (version, at(-3600 + 13 * version + rng.uniform(-40, 40)))
                for version in range(1, 268)
                if rng.random() < 0.9
            ],
            "view_consumers": [
                ("a/b c", 205),
                ("Mirror", 205),
                ("mirror", 240),
                ("", 999),
            ],
            "word_feed": self.redelivered(
                [(pick(WORDS), self.moment()) for _ in range(200)]
            ),
            "orders": [
                (key, pick([None, 1, 1, 2, 3, 4, 9]), pick(prices))
                for key in range(-5, 80)
            ],
            "customer": [(1, 0), (2, 1), (3, None), (4, 77)],
            "nation": [(0, "NORTH"), (1, "SOUTH"), (2, "UNUSED")],
        }

    def moment(self):
        uniform_time = at(self.rng.uniform(-30, 3700))
        burst_time = at(self.rng.uniform(1190, 1215))
        return self.pick(
            [
                uniform_time,
                uniform_time,
                uniform_time,
                burst_time,
                self.pick(BOUNDARY_TIMESTAMPS),
            ]
        )

    def customer(self, overlong=False):
        names = [None, "", 'O\'Hara,\n"Jo"', "\U0001f600" * 64] + [
            "n" * 65,
            "n" * 64 + " ",
        ] * overlong
        postal_codes = [None, "", "012345", "012999", "98"] + ["1234567"] * overlong
        return self.pick(names), self.pick([None, *COUNTRIES]), self.pick(postal_codes)

    def events(self):
        def generate_row_image():
            return None if self.rng.random() < 0.1 else self.customer()

        arrivals = [
            (self.pick(IDS), self.pick("cuuuddx"), self.moment()) for _ in range(160)
        ]
        # Create and delete one customer several times per second so that most lookup retries miss it.
        flapping = [
            (20, "cd"[i % 2], at(1200 + 0.25 * (i // 2) + 0.03 * (i % 2)))
            for i in range(80)
        ]
        ordered = sorted(
            arrivals,
            key=lambda arrival: arrival[2]
            + timedelta(seconds=self.rng.uniform(-400, 0)),
        )
        return [
            (
                5 * position - 100,
                key,
                op,
                generate_row_image(),
                generate_row_image(),
                (arrived_at - self.lag()).replace(microsecond=0),
                arrived_at,
            )
            for position, (key, op, arrived_at) in enumerate(ordered + flapping)
        ]

    def lag(self):
        return timedelta(seconds=self.pick([0, 1, -2, 30, 599, 900]))

    def order(self):
        known_fields = {
            "order_id": 4,
            "total": self.pick(TOTALS),
            "customer_id": self.pick(IDS),
        }
        fields = known_fields | {"Total": "x", "more": {"total": 1.5}}
        return {
            name: self.maybe_odd(value)
            for name, value in fields.items()
            if self.rng.random() < 0.9
        }

    def envelope(self):
        def generate_row_image():
            name, country, postal_code = self.customer()
            key = self.maybe_odd(self.pick(IDS[5:14]))
            known_fields = {
                "id": key,
                "name": name,
                "country": country,
                "postal_code": self.maybe_odd(postal_code),
            }
            extra_fields = {
                "limit": [1, 2**40, 0.5],
                "Limit": [True, 3],
                "flag": [False, None],
                "tags": [[1], 2],
            }
            return known_fields | {
                name: self.pick(values)
                for name, values in extra_fields.items()
                if self.rng.random() < 0.2
            }

        row_images = {
            field: (
                generate_row_image()
                if self.rng.random() < 0.9
                else self.pick([None, 7])
            )
            for field in ("before", "after")
        }
        return {"op": self.pick([*"rcuuuudU", None, 1]), **row_images}

    def maybe_odd(self, value):
        return self.pick(EDGE_CASE_NUMBERS) if self.rng.random() < 0.1 else value

    def messages(self, payload_factory):
        payloads = [
            json.dumps(payload_factory(), ensure_ascii=self.pick([True, False]))
            for _ in range(150)
        ]
        payloads[::5] = [
            '{"meta":{"twice":1,"twice":2},' + payload[1:] for payload in payloads[::5]
        ]
        payloads += MALFORMED_PAYLOADS
        self.rng.shuffle(payloads)
        return self.redelivered(
            [
                (2 * index, payload, self.moment())
                for index, payload in enumerate(payloads)
            ]
        )

    def redelivered(self, rows):
        with_duplicates = rows + self.rng.choices(rows, k=len(rows) // 8)
        self.rng.shuffle(with_duplicates)
        return with_duplicates
