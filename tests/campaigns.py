"""Builders for test input tables. All IDs and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from vouchercast.features.dataset import STANDARD_INPUTS
from vouchercast.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

MISSING_VALUES = [None, "", "null", " null "]
# Includes equal rates in different formats, rates on bucket boundaries, and rates of 0, -0.5 and -1.
DISCOUNTS = [
    "20:1",
    "100:5",
    "0.95",
    "200:20",
    "0.9",
    "50:10",
    "0.8",
    "30:5",
    "1",
    "1.5",
    "10:10",
    "10:15",
    "10:20",
]
EDGE_CASE_DISCOUNTS = [
    "007:02",
    "0:5",
    "30:",
    ":5",
    "5.",
    ".5",
    "1e-1",
    "NaN",
    "50:10:2",
    "20：5",
    "fixed",
    "terms " * 3000,
]
EDGE_CASE_NUMBERS = [
    "11",
    "007",
    "999999999",
    "1234567890",
    "-1",
    "+3",
    "3.0",
    "2km",
    "３",
    "4\n",
    "\t4",
    "NULL",
]
EDGE_CASE_DATES = [
    "20160231",
    "2016-05-20",
    "00000000",
    "2016051",
    "201605160",
    "２０１６0516",
    "20160516\n",
]
EDGE_CASE_DATES += [
    "00000101",
    "00020101",
    "15821010",
    "19691231",
    "20170101",
    "99981231",
]
WINDOW_BOUNDARY_DATES = "0115 0116 0131 0201 0301 0302 0315 0316 0330 0331 0416 0417 0430 0501 0515 0516 0531 0615 0616".split()


def write_rows(data_dir: Path, table: str, rows, part: str | None = None) -> str:
    """Write tuples in schema order as a Parquet input table, or as one part file if ``part`` is given."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[table].items()]
    )
    path = Path(data_dir) / f"{table}.parquet"
    if part is not None:
        path /= f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(data_dir)


def write_campaign(data_dir: Path, **rows_by_table) -> str:
    """Write all input tables, leaving unspecified tables empty."""
    for table in SCHEMAS:
        write_rows(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[tuple]:
    """Read an input table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()
    ]


class EdgeCaseRowGenerator:
    """Generate random rows with skewed, low-cardinality keys. One hot key gets a third of the rows."""

    def __init__(self, seed: int = 7) -> None:
        self.random = random.Random(seed)

    def key(self, num_keys: int) -> int:
        return 1 if self.random.random() < 1 / 3 else self.random.randint(2, num_keys)

    def dirty(self, value: str | None, malformed_values: list[str]) -> str | None:
        sample = self.random.random()
        if sample < 0.08:
            return self.random.choice(malformed_values)
        if sample < 0.16 or value is None:
            return self.random.choice(MISSING_VALUES)
        return (
            self.random.choice([f" {value}", f"{value}  "]) if sample < 0.3 else value
        )

    def days(self, start_date: date, num_days: int) -> tuple[str | None, str | None]:
        received_date = start_date + timedelta(self.random.randrange(num_days))
        if self.random.random() < 0.3:
            received_date = date.fromisoformat(
                "2016" + self.random.choice(WINDOW_BOUNDARY_DATES)
            )
        days_to_redeem = self.random.choice(
            [None] * 8 + [-2, 0, 1, 3, 7, 15, 16, 59, 60, 61]
        )
        redeemed_date = (
            None
            if days_to_redeem is None
            else f"{received_date + timedelta(days_to_redeem):%Y%m%d}"
        )
        return self.dirty(f"{received_date:%Y%m%d}", EDGE_CASE_DATES), self.dirty(
            redeemed_date, EDGE_CASE_DATES
        )

    def store_row(
        self, start_date: date = date(2016, 1, 1), num_days: int = 182
    ) -> tuple:
        coupon = (
            self.random.choice([None, None, -1])
            if self.random.random() < 0.2
            else self.key(15)
        )
        discount = self.dirty(self.random.choice(DISCOUNTS), EDGE_CASE_DISCOUNTS)
        distance = self.dirty(str(self.random.randint(0, 10)), EDGE_CASE_NUMBERS)
        return (
            self.key(60),
            self.key(12),
            coupon,
            discount,
            distance,
            *self.days(start_date, num_days),
        )

    def scoring_row(self) -> tuple:
        return self.store_row(date(2016, 7, 1), 31)[:-1]

    def web_row(self) -> tuple:
        action = self.dirty(self.random.choice("001229"), EDGE_CASE_NUMBERS)
        coupon = self.dirty(
            self.random.choice([None, "fixed", "0", "9" * 18]),
            ["FIXED", "9" * 19, "-4"],
        )
        discount = self.dirty(
            self.random.choice(["fixed", *DISCOUNTS]), EDGE_CASE_DISCOUNTS
        )
        return (
            self.key(45) * 2 - 1,
            self.key(5),
            action,
            coupon,
            discount,
            *self.days(date(2016, 1, 1), 190),
        )

    def with_repeats(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def feed_lines(self) -> list[tuple]:
        offline_rows = [self.store_row() for _ in range(250)]
        unredeemed_rows = [(*row[:-1], None) for row in offline_rows]
        feeds = {
            "offline": self.with_repeats(offline_rows + unredeemed_rows),
            "test": [self.scoring_row() for _ in range(60)],
            "online": [self.web_row() for _ in range(100)],
            "Offline": offline_rows[:3],
        }
        corruptions = [
            "{}\r",
            "{}\r\r",
            "{},",
            "x{}",
            ",{}",
            '"{}',
            "\ufeff{}",
            "",
            "\r",
            " ",
            "1,2",
            "1,x,,,,,",
        ]
        lines = [
            (
                feed,
                self.random.choice(["{}"] * 50 + corruptions).format(
                    ",".join("" if v is None else str(v) for v in row)
                ),
            )
            for feed, rows in feeds.items()
            for row in rows
        ]
        lines += [
            ("offline", f"1,1,1,20:1,{n % 3},20160301,{'20160305' if n % 2 else ''}")
            for n in range(40)
        ]
        self.random.shuffle(lines)
        return [
            (
                n,
                feed,
                f"{feed}_{n % 4}.csv",
                n % 50 + 1,
                datetime(2016, 2 + n % 3, 1 + n % 2, 23, 30),
                line,
            )
            for n, (feed, line) in enumerate(lines)
        ]

    def outside_scores(self, offline_rows: list[tuple]) -> list[tuple]:
        keys = [
            (row[0], row[2] or -1, int(row[5]))
            for row in offline_rows[::3]
            if (row[5] or "").strip().isdigit()
        ]
        probs = [
            None,
            float("nan"),
            -1.0,
            1.5,
            0.0,
            1.0,
            1e-300,
            *(n / 20 for n in range(20)),
        ]
        rows = [
            (
                *key,
                self.random.choice([self.random.choice(probs), self.random.random()]),
                model,
            )
            for key in [*keys, (999, 1, 20160401), (1, 1, -5)]
            for model in ("model_a", "model_b", "model_c", "Model_A")
        ]
        return self.with_repeats(rows) + [
            (999, 1, 20160401, 0.5, "never matched"),
            (1, 1, 20160401, None, "failed"),
        ]


def write_edge_case_campaign(data_dir: Path, seed: int = 7) -> str:
    """Write a campaign with missing, malformed, duplicate and boundary values."""
    generator = EdgeCaseRowGenerator(seed)
    offline_rows = generator.with_repeats([generator.store_row() for _ in range(1500)])
    # The same coupon receipt at two merchants with no other history, which yields indistinguishable dataset rows.
    offline_rows += [
        (70, merchant, 70, "20:1", "1", "20160520", None) for merchant in (70, 71)
    ]
    importances = [
        (name, generator.random.choice([0, 10, 11, 500]))
        for name in STANDARD_INPUTS[::2]
    ]
    return write_campaign(
        data_dir,
        offline_log=offline_rows,
        offline_test=generator.with_repeats(
            [generator.scoring_row() for _ in range(200)]
        ),
        online_log=generator.with_repeats([generator.web_row() for _ in range(500)])
        + [(3, None, None, None, None, None, None)],
        feed_lines=generator.feed_lines(),
        outside_scores=generator.outside_scores(offline_rows),
        importance_list=[
            *importances,
            ("label", 1),
            ("week_6.0", 3),
            ("Discount_Rate", 2),
            ("min_spend ", 2),
        ],
    )
