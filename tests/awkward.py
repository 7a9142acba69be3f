"""Small input tables full of awkward rows. All ids, names and corrupted cells are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from crewbalance.operators.scans import BLOCK_BITS
from crewbalance.sources.tables import FEED_HEADERS, SCHEMAS

MONTHS = (
    (11, 2024),
    (12, 2024),
    (1, 2025),
    (2, 2025),
    (4, 2025),
    (11, 2025),
    (12, 2025),
)
NULL_LIKE_VALUES = (None, "", "NULL", "#N/A N/A", "nan")
EDGE_CASE_STRINGS = (
    "a;b",
    'say "hi"',
    " padded ",
    "two\nlines",
    "cr\rlf\r\n",
    "#hash",
    "back\\",
)
EDGE_CASE_STRINGS += ("Łukasz 😀", "\uffee", " NA", "0", "ALL")
BAD_DATES = (
    "31/02/2025",
    "1/1/1677",
    "2025-01-01",
    "1/1/25",
    "1/1/2025\n",
    " 1/1/2025",
    "١/١/٢٠٢٥",
    "0/1/2025",
)
BAD_TIMES = ("7.40", "12:60", "100:00", "1:5", "08:00\n", "-1:00", "CNL")

_ARROW_TYPES = {
    "bigint": "int64",
    "string": "string",
    "double": "float64",
    "timestamp_ntz": "timestamp[us]",
}


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all five input tables. Omitted tables are empty and omitted fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, [])), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write tables with malformed data, duplicate keys, ties and extreme values, in random row order."""
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "flight_schedule": generator.schedule(),
        "crew_roster": generator.roster(),
        "crew_status": generator.status(),
        "inbox_lines": generator.inbox(),
        "outlier_rules": generator.rules(),
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return write_tables(output_dir, **tables)


class _EdgeCaseGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        ranks = ["CPT"] * 6 + ["FO"] * 4 + ["FA1"] * 2 + ["FA"] * 22
        self.crew = [
            (f"{index * 70001:07d}", rank) for index, rank in enumerate(ranks, 1)
        ]
        self.crew += [("K0010\t", "FO"), ("#12345\u3000", "CPT"), ('😀;"4567', "FA")]
        self.crew += [("0      ", "FA"), ("NA     ", "FA")]

    def spoil(
        self, value: str | None, *replacements: str, rate: float = 0.04
    ) -> str | None:
        """With probability `rate`, replace `value` with a null-like value or one of `replacements`."""
        return (
            self.choice(NULL_LIKE_VALUES + replacements)
            if self.random() < rate
            else value
        )

    def leg(self, month: int, year: int) -> list[dict]:
        start = self.randrange(0, 1440, 60)
        duration = self.randrange(30, 600, 15)
        delay = self.choice((0, 0, 20, -45, 719, 720))
        duration = self.choice((0, 1440, 5999)) if self.random() < 0.02 else duration
        times = {
            "std": start,
            "sta": start + duration,
            "atd": start + delay,
            "ata": start + delay + duration,
        }
        times = {
            column: f"{minute // 60 % 24}:{minute % 60:02d}"
            for column, minute in times.items()
        }
        leg_crew = self.choices(self.crew, k=self.randint(1, 5)) + [
            ("9999999", "FA")
        ] * self.randint(0, 2)
        day = self.choice(
            (
                1,
                28 if month == 2 else 30,
                self.randint(1, 28),
                self.randint(1, 28),
                self.randint(1, 28),
            )
        )
        fields = {
            "flight_date": self.spoil(
                f"{day}/{month:02d}/{year}",
                *BAD_DATES,
                "1/1/1678",
                "31/12/2261",
                rate=0.15,
            ),
            "flt": self.spoil(f"XX{self.randint(1, 4)}", *EDGE_CASE_STRINGS),
            "flight_type": self.spoil("J", rate=0.95),
            "reg": self.spoil("XX-AAA", *EDGE_CASE_STRINGS, rate=0.2),
            "ac": self.spoil(self.choice(("N210", "N210", "N210", "N 210", "W470"))),
            "dep": self.spoil(self.choice(("AAA", "BBB")), rate=0.2),
            "arr": self.spoil("CCC"),
            **{
                column: self.spoil(time, *BAD_TIMES, "24:00", rate=0.08)
                for column, time in times.items()
            },
            "block_time": self.spoil(
                f"{duration // 60:02d}:{duration % 60:02d}",
                *BAD_TIMES,
                "0:01",
                "1:07",
                rate=0.2,
            ),
            "crew_count": self.spoil(str(len(leg_crew)), "4+2", "0007", "007"),
        }
        edge_case_tokens = (
            "05 OBS 1234567 X",
            "FO",
            "01 cpt 0070001 X",
            "1 CPT 0070001 X",
            "03 FA1 0770011 ALFORD",
        )
        tokens = [
            self.spoil(
                f"01 {rank} {crew_id} {self.spoil('N', 'ALFORD', 'CPT')}",
                *edge_case_tokens,
            )
            for crew_id, rank in leg_crew
        ]
        blank_fields = dict.fromkeys(fields, self.choice(NULL_LIKE_VALUES))
        return [
            {**(blank_fields if index else fields), "crew": token}
            for index, token in enumerate(tokens)
        ]

    def schedule(self) -> list[dict]:
        """Generate exports with IDs out of arrival order and line gaps that split many legs across fill blocks."""
        rows = []
        for index, (month, year) in enumerate(MONTHS * 3):
            lines = [
                line
                for _ in range(self.choice((4, 40, 40)))
                for line in self.leg(month, year)
            ]
            received_at = dt.datetime(year, month, 28) + dt.timedelta(
                days=self.choice((2, 10, 10, 45))
            )
            export_id = (index * 8 % 21 - 3) * 10**9
            line_no = self.choice((1, -50, 2**40))
            for line in lines[self.randint(0, 2) :]:
                line_no += self.choice((1, 1, 1, 2, 2**BLOCK_BITS // 3))
                jitter = dt.timedelta(days=self.random() < 0.02)
                rows.append(
                    {
                        "export_id": export_id,
                        "line_no": line_no,
                        "received_at": received_at + jitter,
                        **line,
                    }
                )
        return rows

    def listing(self, crew_id: str, month: int, year: int) -> dict:
        month_variants = (f"{month}", f"{month:02d}", f" {month}\t")
        return {
            "crew_id": self.spoil(
                crew_id, f"\u00a0{crew_id} ", crew_id.lstrip("0"), "  ", rate=0.06
            ),
            "month_no": self.spoil(
                self.choice(month_variants), "13", "0", "001", rate=0.02
            ),
            "year_no": self.spoil(str(year), "25", "2262", f"{year}.0", rate=0.02),
            "remark": self.spoil(
                None, *EDGE_CASE_STRINGS, 'long; "note" ' * 400, rate=0.2
            ),
        }

    def roster(self) -> list[dict]:
        rows = [
            {
                **self.listing(crew_id, month, year),
                "crew_name": self.spoil(
                    f"NAME {crew_id}", *EDGE_CASE_STRINGS, rate=0.1
                ),
                "base": self.spoil(
                    self.choice(("AAA",) * 6 + ("A AA", "BBB")), " ", "0", "ALL", "A.A"
                ),
                "ac": self.spoil(self.choice(("N210", "N 210")), "W470"),
                "pos": self.spoil(rank, "SO", "fo", "CPT ", "0", rate=0.06),
            }
            for month, year in MONTHS
            for crew_id, rank in self.crew + [("5555555", "FO")]
            for _ in range(self.choice((1,) * 12 + (0, 2, 3)))
        ]
        return [
            {"roster_line": 3 * index - 20, **row} for index, row in enumerate(rows)
        ]

    def status(self) -> list[dict]:
        crew_members = self.crew + [("5555555", "FO"), ("7777777", "FO")]
        keys = [(self.choice(crew_members)[0], *self.choice(MONTHS)) for _ in range(60)]
        codes = ("INS", "STR", "0", "0", " 0", "a;b", "IN", None, "NA")
        return [
            {**self.listing(*key), "status_code": self.choice(codes)}
            for key in keys
            for _ in range(self.choice((1, 1, 2, 4)))
        ]

    def inbox(self) -> list[dict]:
        rows = []
        feeds = [*FEED_HEADERS] * 5 + ["payroll"]
        for file_index, feed in enumerate(feeds):
            columns = {
                **FEED_HEADERS.get(feed, FEED_HEADERS["status"]),
                "REMARK": "remark",
            }
            header = self.sample(list(columns), len(columns)) + self.choice(
                ([], ["AC"], ["", "DE;SK"])
            )
            if feed == "schedule":
                records = [
                    line
                    for _ in range(25)
                    for line in self.leg(*self.choice(MONTHS[:2]))
                ]
            else:
                records = self.sample(
                    self.roster() if feed == "roster" else self.status(), 60
                )
            data_rows = [
                [record.get(columns.get(name, "crew_id")) for name in header]
                for record in records
            ]
            lines = self.damage(
                [self.line(row) for row in (header, *data_rows)], file_index
            )
            metadata = {
                "file_id": 90 - file_index // 2,
                "feed": feed,
                "received_at": dt.datetime(2026, 2, self.randint(1, 2)),
            }
            rows += [
                {**metadata, "line_no": 2 * index + file_index % 2, "raw_line": line}
                for index, line in enumerate(lines)
            ]
        return rows

    def line(self, fields: Sequence[str | None]) -> str:
        def format_field(text: str) -> str:
            is_quoted = ";" in text or text.startswith('"') or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if is_quoted else text

        return ";".join(format_field(field or "") for field in fields)

    def damage(self, lines: list[str], file_index: int) -> list[str]:
        """Corrupt a sample of lines. Specific `file_index` values produce an invalid or empty file."""
        header, body = lines[0], lines[1:]
        for index in self.sample(range(len(body)), 10):
            line = body[index]
            malformed_lines = (
                line[:9],
                line + ";",
                line + "\r\r",
                '"' + line,
                '"x"y;' + line,
            )
            body[index] = self.choice(("", "\r", "\ufeff", " ", *malformed_lines, ";;"))
        bad_files = {
            9: [header.lower(), *body],
            10: ['"' + header, *body],
            11: ["", "\r"],
            12: [header],
        }
        line_ending = self.choice(("", "\r"))
        return bad_files.get(
            file_index,
            [
                "",
                "\ufeff" + header + line_ending,
                *(line + line_ending for line in body),
            ],
        )

    def rules(self) -> list[dict]:
        rules = [
            ("hours", 10.0, None),
            ("sigma", 1.28, "cabin"),
            ("hours", 0.0, "cockpit"),
            ("sigma", 2.0, "ground"),
        ]
        rules += [
            ("hours", amount, None)
            for amount in (None, -1.0, float("nan"), float("inf"))
        ]
        rules += [(None, 1.0, None), ("Hours", 1.0, None)]
        columns = ("rule_id", "rule_name", "rule_kind", "amount", "crew_type")
        return [
            dict(zip(columns, (rule_id, self.choice(("trial", None)), *rule)))
            for rule_id, rule in enumerate(rules)
        ]
