"""Small source tables of edge-case rows. All data, including the malformed text, is synthetic.

Values are sampled from small pools to produce duplicate keys, tied timestamps and exact boundary
values. The first value of a pool is sampled about a third of the time, so every table has skewed keys.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from pennant.sources.datasets import BASEBALL, BILLING, Dataset
from tests.helpers import make_arrow_table

BLANKS = [None, "", " ", "\t", "\u00a0", "\u2003\x1f", "\x85"]
PLAYERS = [
    "p0",
    *[f"p{n}" for n in range(1, 14)],
    "P1",
    "p1 ",
    " ",
    "",
    None,
    "\U0001f600",
    "\ufffd",
]
TEAMS = [
    "AAA",
    "BBB",
    "CCC",
    "aaa",
    "AAA ",
    " ",
    "",
    "007",
    "7",
    "NULL",
    'a,"b"\\',
    "two\nlines",
    None,
]
YEARS = [
    2001,
    2002,
    2003,
    2004,
    2006,
    2019,
    2020,
    2021,
    -5,
    1849,
    1850,
    2030,
    2031,
    None,
]
COUNTS = [32, 0, 1, 3, 5, 8, 160, 300, -1, None]
AMOUNTS = [
    "100.00",
    "0.00",
    "0.01",
    "0.05",
    "1.00",
    "33.33",
    "200.00",
    "-100.00",
    "-0.01",
    "-450.00",
    None,
]
COMPUTE_TYPES = [
    "OnDemand:m5.large",
    "OnDemand:c5",
    "OnDemand:",
    "Spot:m5.large",
    "Spot:a:b",
]
USAGE_TYPES = [*COMPUTE_TYPES, "Stored:x", "a|b", "", None]
SERVICES = [
    "Compute",
    "ObjectStore",
    "BlockStore",
    "Monitoring",
    "Functions",
    "Keys",
    "compute",
    "",
    None,
]
OBJECT_KEYS = [
    "a/hot",
    "a/1",
    "a/x/1",
    "b/1",
    "b/2",
    "c/1",
    "d/1",
    "A/1",
    "no_folder",
    "/rooted",
    "é b/1",
]
BUCKETS = ["landing", "curated", "analytics", "Landing"]

# Daylight saving time starts in New York on this date, skipping 02:00 to 03:00.
DST_START = datetime(2025, 3, 9)
SNAPSHOT = datetime(2025, 7, 1)

FIELD_TEXTS = {
    "string": [
        "a",
        "b",
        "é ",
        " ",
        "",
        '""',
        '"x, y"',
        '"say ""hi"""',
        "NULL",
        "007",
        "#note",
        "back\\",
        '"\t"',
    ],
    "int": [
        "2001",
        "7",
        "+5",
        "-3",
        "1849",
        "2031",
        '"12"',
        "",
        " 7",
        "12.5",
        "n/a",
        "2147483648",
        "٣",
    ],
    "double": [
        "1500000",
        "0",
        "-2.5",
        "1.5E6",
        ".5",
        "5.",
        "",
        " 7",
        "1d",
        "NaN",
        "$3.10",
    ],
    "date": [
        "2025-01-31",
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        "2025-01-05 ",
        "01/05/2025",
        "",
    ],
    "decimal(18,2)": [
        "1.25",
        "10",
        "-3.5",
        "+0.01",
        '"7.00"',
        "1.234",
        "1e3",
        " 1",
        ".5",
        "",
        "12345678901234567",
    ],
}


# Boundary and extreme values for each type, keyed by Arrow type name.
EXTREMES = {
    "int32": [2**31 - 1, -(2**31)],
    "double": [math.nan, math.inf, -math.inf, -0.0, 2.0**-10, 2.0**40],
    "decimal128(18, 2)": ["9999999999999999.99", "-9999999999999999.99"],
    "date32[day]": [date(1, 1, 1), date(1899, 12, 31), date(9999, 11, 30)],
    "string": ["x" * 5000, "a\rb", "\x00", "%2F/=:*", "\ufeffa", "\\N"],
}


class EdgeCaseTableGenerator:
    """Generates random rows for each source table through a method named after that table."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)

    def pick(self, pool: Sequence):
        return pool[0] if self.random.random() < 0.3 else self.random.choice(pool)

    def several(self, n_rows: int, make_row: Callable[[int], tuple]) -> list[tuple]:
        return [
            make_row(row_id)
            for row_id in self.random.sample(range(10 * n_rows), n_rows)
        ]

    def with_repeats(
        self, n_rows: int, make_row: Callable[[int], tuple]
    ) -> list[tuple]:
        rows = self.several(n_rows, make_row)
        return rows + self.random.choices(rows, k=n_rows // 8)

    def with_extremes(self, rows: list[tuple], schema: pa.Schema) -> list[tuple]:
        """Replace about 2% of values with extreme values, keeping duplicate rows identical."""
        pools = [EXTREMES.get(str(data_type)) for data_type in schema.types]

        def maybe_replace(value: object, pool: list | None) -> object:
            return (
                self.random.choice(pool)
                if pool and self.random.random() < 0.02
                else value
            )

        replacements = {row: tuple(map(maybe_replace, row, pools)) for row in rows}
        return [replacements[row] for row in rows]

    def span(self, minutes: Sequence[int]) -> timedelta:
        return timedelta(
            minutes=self.random.choice(minutes),
            microseconds=self.pick([0, 0, 0, 1, -1, 500_000]),
        )

    def moment(
        self, start: datetime = DST_START, days: Sequence[int] = (0, 1)
    ) -> datetime:
        return (
            start
            + timedelta(days=self.random.choice(days))
            + self.span(range(0, 240, 15))
        )

    def stint(self, _row_id: int) -> tuple:
        key = [
            self.pick(pool)
            for pool in (PLAYERS, YEARS, [1, 2, 3, None], TEAMS, ["AL", "NA", None])
        ]
        return (*key, *[self.pick(COUNTS) for _ in range(17)])

    def batting(self) -> list[tuple]:
        return self.with_repeats(500, self.stint)

    def batting_changes(self) -> list[tuple]:
        return self.with_repeats(
            150,
            lambda n: (n, date(2025, 6, self.random.randint(23, 27)), *self.stint(n)),
        )

    def salaries(self) -> list[tuple]:
        pools = (
            YEARS,
            TEAMS,
            ["AL", "NL", None],
            PLAYERS,
            [5e5, 3.2e7, 1e6, 62500.5, 0.0, -5e5, None],
        )
        return self.with_repeats(400, lambda _: tuple(map(self.pick, pools)))

    def people(self) -> list[tuple]:
        game_dates = [
            "2001-04-01",
            "02/29/2000",
            "02/29/2001",
            "2001-4-1",
            "1999-12-31 ",
            "0000-01-01",
            "soon",
            None,
        ]
        external_ids = [None, *BLANKS, *[f"r{n}" for n in range(150)]]
        pools = (
            [*PLAYERS[:8], *PLAYERS[-7:], *[f"q{n}" for n in range(60)]],
            *(
                [1980, 1986, 1941, 999, 10000, None],
                [2, 12, 13, 0, None],
                [29, 30, -1, None],
            ),
            *(["Zed", "Åland", "", None], [None], ["Town", "town", None]),
            *[[None]] * 6,
            *(
                ["Ann", " ANN ", "Anne", "Añn", "\U0001f600", "", None],
                ["Lee", "Le", "Leigh", "eL", " ", None],
            ),
            *(
                ["x" * 1500, None],
                [180, None],
                [70],
                ["R"],
                ["L"],
                game_dates,
                game_dates,
                external_ids,
                external_ids,
            ),
        )
        return self.with_repeats(150, lambda _: tuple(map(self.pick, pools)))

    def schools(self) -> list[tuple]:
        pools = (
            ["s1", "s2", "S1", " ", None],
            ["North", "north", "École", None],
            ["c"],
            ["s"],
            ["n", None],
        )
        return self.with_repeats(12, lambda _: tuple(map(self.pick, pools)))

    def college_playing(self) -> list[tuple]:
        pools = ([*PLAYERS, "q1"], ["s1", "s2", "s9", " ", "", None], YEARS)
        return self.with_repeats(60, lambda _: tuple(map(self.pick, pools)))

    def billing_lines(self) -> list[tuple]:
        days = [date(2025, 2, 20) + timedelta(days=n) for n in range(130)] + [
            date(2024, 2, 29),
            date(2024, 12, 31),
        ]
        tag_pools = (
            ["web", "etl", "Web", " web"],
            ["prod", "prod", "dev"],
            ["ann", "bo", "Bo"],
            ["1", "2", "3", "01"],
        )

        def make_billing_line(_row_id: int) -> tuple:
            day = self.random.choice(days)
            delay = timedelta(days=self.pick([1, 3, 4, 35, 36, -2])) + self.span([0])
            exported_at = datetime(day.year, day.month, day.day) + delay
            tag_values = [
                self.pick(pool) if self.random.random() < 0.8 else self.pick(BLANKS)
                for pool in tag_pools
            ]
            charge = map(self.pick, (SERVICES, USAGE_TYPES, AMOUNTS))
            return (self.pick([day] * 9 + [None]), *charge, *tag_values, exported_at)

        return self.with_repeats(1500, make_billing_line)

    def storage_objects(self) -> list[tuple]:
        def make_object_version(row_id: int) -> tuple:
            created_at = self.moment(
                SNAPSHOT, [2, -1, -8, -29, -30, -31, -89, -90, -91, -120]
            )
            attrs = map(self.pick, (BUCKETS, OBJECT_KEYS, [10, 0, 1 << 40, None]))
            return (
                row_id,
                *attrs,
                created_at,
                self.pick(["standard", "infrequent", None]),
                self.random.random() < 0.25,
            )

        return self.several(120, make_object_version)

    def access_log(self) -> list[tuple]:
        pools = (
            *(
                ["ann", "bo", "Ann", "", None],
                ["etl", "engineer", "analyst", "admin", "Admin", None],
            ),
            *(
                [None, *range(100)],
                ["get", "put", "put", "list", "delete", "GET"],
                BUCKETS,
                [*OBJECT_KEYS, None],
            ),
            *([5, 0, None], [True, True, False, None], [200, 200, 299, 300, 199, 403]),
        )

        def make_request(row_id: int) -> tuple:
            event_time = self.moment(SNAPSHOT, [0, -1, -2, -4, -23, -30, -61])
            delay = self.span([0, 1, 60, 1440, 4320, 4320, 9000, -100_000])
            return (row_id, event_time, event_time + delay, *map(self.pick, pools))

        return self.with_repeats(700, make_request)

    def role_assignments(self) -> list[tuple]:
        def make_assignment(row_id: int) -> tuple:
            granted_at = self.moment(SNAPSHOT, [0, -1, -4, -30, -90])
            revoked_at = self.pick(
                [granted_at + self.span([0, -15, 15, 1440, 50_000])] * 5 + [None]
            )
            return (
                row_id,
                *map(
                    self.pick,
                    (["ann", "bo", "cy", "", None], ["etl", "admin", "x", None]),
                ),
                granted_at,
                revoked_at,
            )

        return self.several(60, make_assignment)

    def cluster_launches(self) -> list[tuple]:
        pools = (
            *(["job"] * 9 + ["Job", None], ["m5.large"] * 9 + ["m5.4xlarge", "", None]),
            *(
                ["m5.xlarge"] * 9 + ["c5.large"],
                [4, 1, 8, 9, 0, -2, None],
                [15] * 9 + [16, -1, None],
            ),
            ["1-lts-2"] * 9 + ["-lts-", "lts", "1-lts-2\n", None],
            *(
                ["pool", "small", "Pool", "", None],
                ["dugout"] * 5 + ["web", "etl", " ", None],
            ),
            *(["1234"] * 9 + ["1234 ", None], [None] * 9 + [""]),
        )
        launches = []
        for cluster_id in range(60):
            launched_at = self.moment(days=[0, 0, 1, 3, 113, 115])
            ended_at = self.pick(
                [launched_at + self.span([0, -15, 15, 30, 120, 1320, 3000])] * 9
                + [None]
            )
            launches.append((cluster_id, launched_at, ended_at, *map(self.pick, pools)))
        return launches

    def job_runs(self) -> list[tuple]:
        pools = (
            range(40),
            ["load", "Load", "report"],
            [1, 1, 2],
            ["schedule", "manual"],
            [*range(65), None],
        )
        errors = ["Task 7 failed", "Task 8 failed\n\tat made.up(line 1)", "", None]

        def make_attempt(row_id: int) -> tuple:
            day = DST_START + timedelta(days=self.random.randint(-6, 6))
            around_six_local = day + self.span([600, 610, 660, 670])
            started_at = self.random.choice([self.moment(), around_six_local])
            ended_at = self.pick(
                [started_at + self.span([0, -15, 14, 15, 30, 600])] * 5 + [None]
            )
            status = self.pick(["success", "failed", "timeout", None])
            return (
                row_id,
                *map(self.pick, pools),
                started_at,
                ended_at,
                status,
                self.pick(errors),
            )

        return self.several(250, make_attempt)

    def landing_lines(self) -> list[tuple]:
        rows, file_ids = [], count(-1)
        for dataset in (*BASEBALL, BILLING):
            expected = dataset.headers
            drifted = [
                expected[::-1],
                [name.upper() for name in expected],
                [*expected[1:], "x", "", "x", expected[-1]],
            ]
            for header in [
                expected,
                [f'"{name}"' for name in expected],
                *drifted,
                [" "],
                None,
            ]:
                file_id, landed_at = next(file_ids), self.moment()
                rows += [
                    (file_id, dataset.name, landed_at, *line)
                    for line in self.file(dataset, header)
                ]
            rows.append(
                (next(file_ids), dataset.name, self.moment(), 1, ",".join(expected))
            )
            resent_lines = list(self.file(dataset, expected))
            for lines in (
                resent_lines,
                resent_lines,
                resent_lines,
                [*resent_lines, (99, "x")],
            ):
                file_id, landed_at = next(file_ids), self.moment()
                rows += [(file_id, dataset.name, landed_at, *line) for line in lines]
        return [*rows, (next(file_ids), "Unknown", self.moment(), 1, "a,b")]

    def file(
        self, dataset: Dataset, header: list[str] | None
    ) -> Iterator[tuple[int, str]]:
        types = [field.data_type for field in dataset.fields]
        if header is not None:
            yield 1, ",".join(header)
        if header == dataset.headers[::-1]:
            types.reverse()
        for line_no in range(2, 22):
            is_clean = self.random.random() < 0.3
            fields = [
                FIELD_TEXTS[dtype][0] if is_clean else self.pick(FIELD_TEXTS[dtype])
                for dtype in types
            ]
            variants = [fields] * 9 + [
                fields[:-1],
                [*fields, ""],
                [""],
                [" \t"],
                ["# note"],
                dataset.headers,
            ]
            yield line_no, ",".join(self.pick(variants))


TABLE_NAMES = (
    "batting",
    "batting_changes",
    "salaries",
    "people",
    "schools",
    "college_playing",
    "billing_lines",
    "landing_lines",
    "storage_objects",
    "access_log",
    "role_assignments",
    "cluster_launches",
    "job_runs",
)


def write_tables(
    output_dir: Path, like: Path, seed: int | None, *, extreme: bool = False
) -> Path:
    """Write all source tables using the schemas in the `like` directory. Tables are empty if `seed` is None."""
    for index, name in enumerate(TABLE_NAMES):
        schema = pq.read_schema(like / f"{name}.parquet")
        rows = []
        if seed is not None:
            generator = EdgeCaseTableGenerator(seed * 100 + index)
            rows = getattr(generator, name)()
            if extreme and name != "landing_lines":
                rows = generator.with_extremes(rows, schema)
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return output_dir
