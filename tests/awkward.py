"""Generate small raw tables full of edge cases. All data is synthetic and deliberately corrupted.

Values are drawn from short lists to produce key collisions, sort ties and timestamps that fall exactly
on window boundaries and deadlines.
"""

import random
from datetime import datetime, timedelta

from tests.tables import DAY_MICROS, SCHEMAS, clock_micros, date_micros

# Month and year boundaries, a leap day, both New York DST transitions, and arbitrary dates.
DATES = [
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-03-01",
    "2024-03-04",
    "2024-03-10",
    "2024-09-30",
]
DATES += ["2024-10-01", "2024-11-03", "2024-12-31", "2025-01-01"]
INVALID_DATES = [None, 0, -1, date_micros("1582-10-10")]

EDGE_CASE_NUMBERS = [
    None,
    "",
    "NA",
    "12.0",
    "-3.7",
    " 7 ",
    "+5",
    "1e3",
    "12d",
    "7,5",
    "\t4",
    "4\n",
    ".5",
    "-.5",
    "5.",
    ".",
]
EDGE_CASE_NUMBERS += [
    "−4",
    "٣",
    "99999999999",
    "2147483648",
    "0000000000000000000016",
    "15.99999999999999999999",
]
EDGE_CASE_NUMBERS += ["1500", "-800", "720", "-720", "40000000"]

EDGE_CASE_YEARS = [None, "None", "0", "1899", "9999", "2e3"]

EDGE_CASE_FIELDS = [
    "",
    "NA",
    '""',
    '"NA"',
    '"12"',
    '"a,b"',
    '"a""b"',
    '""""',
    '"',
    'a"b',
    '"a"b',
    ' "a"',
    '"a" ',
    ",",
    " 12",
]
EDGE_CASE_FIELDS += [
    "12\n",
    "1.0",
    "+7",
    "-",
    "2147483648",
    "9223372036854775808",
    "#x",
    "a\\",
    '"a\nb"',
    "é\U0001f6eb",
]


class _DataGenerator(random.Random):
    def mostly(self, typical_values, edge_cases, edge_case_rate=0.12):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def clock_time(self):
        hour = self.choice([0, 0, 1, 2, 3, 5, 8, 11, 12, 14, 20, 22, 23, 23])
        base_micros = clock_micros(f"{hour}:{self.choice([0, 20, 30, 40])}")
        offset = self.mostly(
            [0],
            [
                999_999,
                -1,
                30_000_000,
                60_000_000,
                61_000_000,
                DAY_MICROS,
                30_000 * DAY_MICROS,
            ],
        )
        return self.mostly(
            [base_micros + offset], [None, None, 2**63 - 1, -(2**63)], 0.06
        )

    def airport(self):
        edge_cases = [None, "", " ", " v1x ", "V1X\t", " AAA", "ZZZ", "a/~"]
        return self.mostly(["V1X", "V1X", "AAA", "BBB", "CCC"], edge_cases)

    def tail(self):
        edge_cases = [
            None,
            "",
            "  ",
            " unknow ",
            "t1 ",
            "T1\t",
            "tä",
            "Ａ",
            "\U0001f6eb",
        ]
        return self.mostly(
            ["UNKNOWN", "UNKNOWN", "T1", "T2", "T3", "T4", "T5"], edge_cases
        )

    def delay(self):
        return self.mostly(
            ["-16", "-15", "-1", "0", "14", "15", "16", "16", "20", "30", "40"],
            EDGE_CASE_NUMBERS,
            0.2,
        )

    def report(self):
        midnight = date_micros(self.choice(DATES))
        return {
            "Year_Month_Day_Micros": self.mostly(
                [midnight, midnight, midnight + DAY_MICROS - 1], INVALID_DATES, 0.04
            ),
            "UniqueCarrier": self.mostly(
                ["Q7", "Q7", "X2", "K9"], [None, "", " q7", "NEW", "A1"]
            ),
            "FlightNum": self.mostly([1, 2, 3], [None, -1, 2**63 - 1], 0.06),
            "TailNum": self.tail(),
            "Origin": self.airport(),
            "Dest": self.airport(),
            "Distance": self.mostly([100, 250], [None, 0, -1, 2**31 - 1]),
            **{
                name: self.clock_time()
                for name in ("CRSDepTime", "DepTime", "CRSArrTime", "ArrTime")
            },
            "CRSElapsedTime": self.mostly(
                [20, 60, 80, 200], [None, 0, -25, 1500, 2**31 - 1, -(2**31)]
            ),
            "DepDelay": self.delay(),
            "ArrDelay": self.delay(),
            "Remarks": self.mostly([None], ["", "late crew"]),
        }

    def other_feed_report(self):
        row = self.report()
        aliases = {
            "FL_DATE": "Year_Month_Day_Micros",
            "Carrier": "UniqueCarrier",
            "FlightNumber": "FlightNum",
        }
        return (
            row
            | {name: row[source] for name, source in aliases.items()}
            | {"DEP_DELAY": row["DepDelay"]}
        )

    def legacy_report(self):
        return self.other_feed_report() | {"ArrDelay": self.choice([None, -2, 16])}

    def messages(self, num_flights):
        rows = []
        for flight in (self.report() for _ in range(num_flights)):
            start = datetime.fromisoformat(
                self.choice(["2024-02-29 12:00", "2024-03-09 12:00"])
            )
            for _ in range(self.randint(1, 4)):
                sent_at = start + timedelta(
                    minutes=30 * self.randrange(72),
                    microseconds=self.mostly([0], [1, -1], 0.3),
                )
                row = flight | {
                    "update_id": len(rows),
                    "last_updated_ts_utc": self.mostly([sent_at], [None], 0.08),
                }
                row |= {"DepDelay": self.delay(), "TailNum": self.tail()}
                rows.append(
                    row
                    | dict.fromkeys(
                        self.choice(
                            [[], ["ArrTime"], ["ArrTime"], ["DepTime", "ArrTime"]]
                        )
                    )
                )
        return [
            row
            for row in rows
            if (row["Year_Month_Day_Micros"] or 0) < date_micros("2024-10-01")
        ]

    def line(self):
        fields = [
            "" if value is None else str(value) for value in self.report().values()
        ]
        for _ in range(self.randrange(3)):
            fields[self.randrange(len(fields))] = self.choice(EDGE_CASE_FIELDS)
        header = ",".join(SCHEMAS["raw_flights"])
        edge_cases = [
            None,
            "",
            " ",
            header,
            header.lower(),
            ";".join(fields),
            ",".join(fields[:-1]),
            "," * 14,
        ]
        return self.mostly([",".join(fields)], edge_cases)

    def carrier_code(self):
        return self.choice(
            [
                None,
                "",
                "Q",
                "Q7",
                "Q7*",
                " X2 ",
                "x2",
                "Aa1",
                "(B-5)",
                "ÉZ",
                "C3",
                "D4",
                "E5",
            ]
        )

    def carrier_name(self):
        names = [
            "Quill Air",
            "Quoin Air",
            " Xeno \t Lines ",
            "Air \U0001f6eb\U0001f6eb\U0001f6eb",
            "A  B\x0bC",
        ]
        return self.choice([None, "", " ", "NULL", " N/A ", "n/a", "\tNULL", *names])

    def airport_entry(self):
        text_columns = ("airport", "city", "state")
        text_values = {
            name: self.choice([None, "NA", f"{name} one", f'{name}, "two"'])
            for name in text_columns
        }
        coordinates = {
            name: self.choice([None, 0.0, 12.5, -200.25]) for name in ("lat", "long")
        }
        code = self.choice(
            [None, "", " ", "V1X", "v1x ", "AAA", "bbb", "BBB\t", "DDD", "A/~"]
        )
        return {"iata": code, "country": "Nowhere", **text_values, **coordinates}

    def plane_entry(self):
        return {
            "tailnum": self.choice(
                [None, " ", "T1", " t1", "T2", "T3", "T4", "T8", "T9", "TÄ"]
            ),
            "type": self.choice([None, "Jet", "jet"]),
            "manufacturer": self.choice([None, "Acme", "ACME "]),
            "model": self.choice([None, "A-1", "A-2"]),
            "year": self.mostly(
                ["1900", "1999.7", " 2019 ", "2020", "2024"], EDGE_CASE_YEARS, 0.4
            ),
        }

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def generate_tables(seed=0):
    """Generate rows for every raw table, keyed by table name."""
    rng = _DataGenerator(seed)
    base_tables = {
        "raw_flights": [rng.report() for _ in range(2500)],
        "raw_flights_partner": [rng.other_feed_report() for _ in range(600)],
        "raw_flights_legacy": [rng.legacy_report() for _ in range(600)],
        "raw_flight_updates": rng.messages(300),
        "raw_airports": [rng.airport_entry() for _ in range(14)],
        "raw_planes": [rng.plane_entry() for _ in range(30)],
        "raw_carriers": [
            {"Code": rng.carrier_code(), "Description": rng.carrier_name()}
            for _ in range(30)
        ],
        "raw_carriers_alt": [
            {"CARRIER": rng.carrier_code(), "CARRIER_NAME": rng.carrier_name()}
            for _ in range(20)
        ]
        + [{"CARRIER": "NEW", "CARRIER_NAME": "Newly Listed"}],
        "raw_carrier_codes": [{"CarrierCode": rng.carrier_code()} for _ in range(10)]
        + [{"CarrierCode": "K9"}],
    }
    lines = [
        {"line_id": n, "file_name": f"drop{n % 3}.csv", "line_text": rng.line()}
        for n in range(1500)
    ]
    tables_with_duplicates = {
        table: rng.with_repeats(rows) for table, rows in base_tables.items()
    }
    tables_with_duplicates["raw_airports"].append(
        {"iata": "ZZZ", "airport": "Zinnia Field", "lat": 12.5, "long": 1.5}
    )
    return tables_with_duplicates | {"raw_flight_lines": lines}
