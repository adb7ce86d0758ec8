"""Small test tables with frequent key collisions and dirty data. All values are synthetic.

Values are sampled from short lists to cover most combinations of ties, conflicts, duplicates
and nulls.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from leadweave.sources.tables import COLUMN_TYPES

NO_BREAK = chr(0xA0)
EM_SPACE = chr(0x2003)
SMILE = chr(0x1F600)
LONG_TEXT = "x" * 300

EDGE_CASE_EMAILS = [
    *[
        None,
        "",
        "  ",
        "refused",
        "desk@example.com",
        " DESK@example.com",
        "desk@example.com\t",
    ],
    *[
        f"{NO_BREAK}Žo@example.com{EM_SPACE}",
        f"a{SMILE}@example.com",
        f"{LONG_TEXT}@example.com",
        "@",
    ],
]
MISTYPED_EMAILS = [
    *[
        "dsk@example.com",
        "desk@example.comm",
        "edsk@example.com",
        "ab@example.com",
        "a@",
    ],
    *[
        "zo@example.com",
        f"{LONG_TEXT}y@example.com",
        "user1@example.con",
        "user@example.com",
    ],
    "moved@example.com",
]
LABELS = [None, "", "unknown", "Motor", " motor ", "pet", "start", "success"]
REGIONS = [None, "", "North", "north", " North", 'Far, "Far" East']
EDGE_CASE_DATES = [
    None,
    "",
    "tbd",
    "2024-02-30",
    "0000-01-01",
    "7.3.24",
    "2024-3-7 10:00",
    "2024-6-5\n",
]
PREMIUMS = [
    *[
        None,
        "",
        "100",
        "100,5",
        " 250.25 ",
        "-40",
        "-0",
        "0",
        "1e3",
        ".5",
        "5.",
        "+7",
        "\t12",
    ],
    *[
        "1.234,56",
        "85d",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "1 000",
        f"{NO_BREAK}9",
        "EUR 5",
    ],
]
STATUSES = [
    *["active", "active", " Active", "cancelled", "CANCELLED", "pending"],
    *["pending\t", "", None],
]
SYSTEMS = [
    ("web", 2, "portal", True, False),
    ("app", 2, None, True, True),
    ("crm", -1, "service", False, True),
    ("legacy", None, None, False, False),
    ("silent", 1, "nobody", True, False),
]
MALFORMED_LINES = [
    *[
        "",
        "   ",
        "\t",
        ",,,,,",
        '"","","","","",""',
        "1,2,3,4,5",
        "1,2,3,4,5,6,7",
        "1;2;3;4;5;6",
    ],
    *[
        '1,2,c,d,e,"cut, short',
        '1,2,"cut, short',
        '1,2,c,d,e,"',
        "1,2,c,d,e,f,",
        "#1,2,c,d,e,f",
    ],
    *["9223372036854775808,2,c,d,e,f", "-9223372036854775808,+2,c,1e5,NA,back\\slash"],
    *[
        "1.0,2,c,d,e,f",
        "1,ID-2,c,d,e,f",
        f"{chr(0x661)},2,c,d,e,f",
        '"7","8", c ,"""",e,"a\\"',
    ],
]


def generate_edge_case_tables(seed: int, size: int = 120) -> dict[str, list[tuple]]:
    """Generate roughly ``size`` rows for each input table."""
    generator = _RowGenerator(seed, size)
    leads = [generator.lead() for _ in range(size)]
    conversions = [generator.conversion() for _ in range(size)]
    return {
        "leads": leads + leads[::10],
        "conversions": conversions + conversions[::10],
        "lead_feed": generator.feed([generator.lead() for _ in range(size // 2)]),
        "conversion_feed": generator.feed(
            [generator.conversion() for _ in range(size)]
        ),
        "export_lines": [
            *_make_export_lines("leads_2023.csv", "leads", leads),
            *_make_export_lines("leads_2024_retry.csv", "leads", leads[::2]),
            *_make_export_lines("conversions_2024.csv", "conversions", conversions),
            *_make_export_lines(
                "conversions_2023 retry.csv", "conversions", conversions[::2]
            ),
            *_make_export_lines("notes.csv", "leads", leads[:3]),
            ("leads_only_header.csv", 1, ",".join(COLUMN_TYPES["leads"])),
        ],
        "crm_emails": [generator.holding() for _ in range(size // 2)],
        "source_systems": SYSTEMS,
    }


class _RowGenerator:
    def __init__(self, seed: int, size: int):
        self._random = Random(seed)
        self._pick = self._random.choice
        self._ids = [None, None, *range(-2, size)]
        self._people = max(size // 5, 1)

    def lead(self) -> tuple:
        lead_id = self._pick(self._ids)
        labels = self._pick(LABELS), self._pick(LABELS)
        return (
            lead_id,
            self._email(lead_id),
            *labels,
            self._date_text(0),
            self._pick(REGIONS),
        )

    def conversion(self) -> tuple:
        lead_id = self._pick(self._ids)
        email = (
            self._pick(MISTYPED_EMAILS) if self._chance(0.15) else self._email(lead_id)
        )
        raw_fields = self._pick(PREMIUMS), self._date_text(2), self._pick(STATUSES)
        return self._pick(self._ids), lead_id, email, *raw_fields

    def holding(self) -> tuple:
        validity_range = [
            None if self._chance(0.3) else self._day(offset) for offset in (0, 2)
        ]
        email = (
            "moved@example.com"
            if self._chance(0.05)
            else self._email(self._pick(self._ids))
        )
        return self._random.randrange(-2, self._people * 3), email, *validity_range

    def feed(self, rows: list[tuple]) -> list[tuple]:
        """Build feed records with duplicates and out-of-order arrivals around a DST transition."""
        rows = rows + rows[::5]
        source_systems = ["web", "app", "crm", "legacy", "unlisted"]
        start = datetime(2025, 3, 23, 2, 30)
        delays = [
            timedelta(days, microseconds=micros)
            for days in (0, 1, 7, 9)
            for micros in (0, 1)
        ]
        record_ids = self._random.sample(range(len(rows)), len(rows))
        return [
            (record_id, *row, self._pick(source_systems), start + self._pick(delays))
            for record_id, row in zip(record_ids, rows)
        ]

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _email(self, lead_id: int | None) -> str | None:
        if self._chance(0.3):
            return self._pick(EDGE_CASE_EMAILS)
        return f"user{(lead_id or 0) % self._people}@example.com"

    def _day(self, offset: int) -> date:
        return date(2024, 5, 1) + timedelta(
            days=20 * (self._random.randrange(5) + offset)
        )

    def _date_text(self, offset: int) -> str | None:
        if self._chance(0.1):
            return self._pick(EDGE_CASE_DATES)
        formats = [
            "{0:%Y-%m-%d}",
            "{0:%d.%m.%Y}",
            "{0:%m/%d/%Y}",
            " {0.day}.{0.month}.{0.year}\t",
        ]
        return self._pick(formats).format(self._day(offset))


def _make_export_lines(file_name: str, table: str, rows: list[tuple]) -> list[tuple]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(
        row for row in rows if not any("\n" in str(value) for value in row)
    )
    header = ",".join(COLUMN_TYPES[table])
    lines = [header, *buffer.getvalue().split("\n"), header, *MALFORMED_LINES]
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]
