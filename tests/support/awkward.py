"""A small data set in which everything collides. All of it, the corrupted files too, is made up for the tests.

Values are drawn from tiny pools, so keys repeat, ties and nulls abound, and one agency, place and hour is crowded.
"""

import csv
import datetime
import json
import random
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from spendmart.schemas import EXPENSES, RIDES, UNIT_CODES, UNIT_NAMES
from spendmart.sources.files import INPUT_TABLES
from tests.support.rows import csv_text, parse_timestamp, make_zip

TEXTS = [
    "Rua A, 1",
    "rua a, 1 ",
    'Bloco "C"',
    '"',
    "a\nb",
    "a\r\nb",
    "[x] {y},",
    "\\",
    "é🚕",
    "true",
    " \t",
    "",
    None,
]
AMOUNTS = ["10.00"] * 6 + [
    "10.01",
    "25.50",
    "33.33",
    "90",
    "60000",
    "250000",
    "0.00",
    "-10.00",
    "-10",
    None,
]
# Covers month and year boundaries and two DST transitions in the test session's time zone.
HOURS = ["2021-12-31 23:30"] * 4 + [
    "2021-09-04 23:40",
    "2022-04-02 23:20",
    "2022-06-30 23:45",
    "2022-09-03 12:00",
]
CSV_EDGE_CASES = [
    "1e3",
    " 1",
    "1.",
    "+1.005",
    "-0",
    "9" * 19,
    "NaN",
    "2022-02-30 10:00:00",
    "2022-01-01",
    "é" * 251,
]
JSON_EDGE_CASES = [
    *[
        "true",
        "[1]",
        '{"a": {"b": [{}]}}',
        "null",
        '" \\t"',
        '"03"',
        "-9",
        "1.50",
        "1e3",
        "-0",
        '"\\u00e9\\/"',
    ],
    *["99999999999999.99", "99999999999999.995", "2147483648", json.dumps("é" * 11)],
]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    ddl = INPUT_TABLES[name].replace("timestamp_ntz", "timestamp")
    schema = pa.table(
        duckdb.connect().execute(f"CREATE TABLE t ({ddl})").table("t")
    ).schema
    return pa.Table.from_pylist(rows, schema)


def write_empty_tables(output_dir: Path) -> None:
    for name in INPUT_TABLES:
        pq.write_table(arrow_table(name, []), output_dir / f"{name}.parquet")


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = RandomDataGenerator(seed)
    rides = rng.with_repeats(rng.ride, 700)
    expenses = rng.with_repeats(rng.expense, 700)
    tables = {
        "raw_rides": rides,
        "ride_updates": rng.deliveries(
            rng.with_repeats(rng.ride, 30) + rng.choices(rides[:20], k=40)
        ),
        "ride_archives": [
            rng.archive(archive_id, rides[:25])
            for archive_id in rng.sample(range(100), 30)
        ],
        "ride_csv_files": [rng.file(file_id, rng.csv(rides)) for file_id in range(16)],
        "raw_expenses": expenses,
        "expense_updates": rng.deliveries(
            [rng.expense(me_referencia=rng.choice([1, 13])) for _ in range(40)]
        ),
        "expense_pages": rng.responses(fetches=70),
        "expense_files": [rng.file(file_id, rng.json_file()) for file_id in range(30)],
    }
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), output_dir / f"{name}.parquet")


class RandomDataGenerator(random.Random):
    def mostly(self, value):
        return value if self.random() < 0.93 else None

    def amount(self) -> Decimal | None:
        text = self.choice(AMOUNTS)
        return text and Decimal(text)

    def with_repeats(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.choices(rows[:10], k=count // 5)

    def deliveries(self, rows: list[dict]) -> list[dict]:
        return [
            row | {"delivered_on": datetime.date(2023, 1, self.randint(2, 5))}
            for row in rows
        ]

    def file(self, file_id: int, content: str) -> dict:
        return {
            "file_id": file_id,
            "file_name": f"A/data_2022{self.randint(1, 20)}.json",
            "content": content,
        }

    def ride(self) -> dict:
        base_time = parse_timestamp(self.choice(HOURS))

        def random_timestamp(
            span_minutes: int, step_minutes: int
        ) -> datetime.datetime | None:
            minutes = self.randrange(0, span_minutes, step_minutes)
            micros = self.choice([0, 0, 0, 1, 59_120_000])
            return self.mostly(
                base_time + datetime.timedelta(minutes=minutes, microseconds=micros)
            )

        def random_coordinate(spread: int) -> Decimal | None:
            return self.mostly(
                Decimal(
                    self.randint(-spread, spread) if self.random() < 0.98 else 20000
                ).scaleb(-2)
            )

        use_hot_key = self.random() < 0.3
        return {field.name: self.choice(TEXTS) for field in RIDES.fields} | {
            "base_origem": self.choice(["NORTH", "NORTH", "north", "SUL É", ""]),
            "qru_corrida": self.mostly(self.randint(0, 300)),
            "nome_orgao": (
                "Água"
                if use_hot_key
                else self.choice(["Água", " ÁGUA ", "Luz", "", " ", None])
            ),
            "km_total": self.mostly(
                Decimal(
                    self.choice(
                        ["1.00", "1.99", "2.00", "2.50", "7.33", "0.00", "-1.00"]
                    )
                )
            ),
            "valor_corrida": self.amount(),
            "data_abertura": base_time if use_hot_key else random_timestamp(300, 10),
            "data_despacho": random_timestamp(300, 1),
            "data_local_embarque": random_timestamp(60, 1),
            "data_inicio": random_timestamp(60, 5),
            "data_final": random_timestamp(self.choice([90, 90, 5000]), 5),
            "origem_latitude": random_coordinate(1 if use_hot_key else 6),
            "origem_longitude": random_coordinate(1 if use_hot_key else 6),
            "destino_solicitado_latitude": random_coordinate(40),
            "destino_solicitado_longitude": random_coordinate(40),
            "destino_efetivo_latitude": random_coordinate(1),
            "destino_efetivo_longitude": random_coordinate(self.choice([1, 1, 60])),
            "ateste_setorial_data": random_timestamp(200_000, 1),
        }

    def expense(self, **overrides) -> dict:
        codes = [self.mostly(self.choice(["1", "1", "11", "2", "-9"]))]
        codes += [
            self.mostly(self.choice(["-9"] * 12 + [str(self.randint(1, 30))]))
            for _ in range(3)
        ]
        return {
            **{field.name: self.choice(TEXTS) for field in EXPENSES.fields},
            **dict(zip(UNIT_CODES, codes)),
            **{
                name: self.choice(["Sede", "Sede", "sede", "Ágil", "", None])
                for name in UNIT_NAMES
            },
            "me_referencia": self.choice([1, 2, 3, 11, 12, 13]),
            "an_referencia": self.choice([2021, 2022]),
            "me_emissao": self.mostly(self.randint(0, 13)),
            "an_emissao": self.mostly(self.choice([2021, 2022])),
            # For expense nature 1, the ids of (status S, month 11) and (status S1, month 1) collide.
            "co_situacao_icc": self.mostly(
                self.choice(["S", "S1", f"T{self.randint(1, 40)}"])
            ),
            "co_natureza_despesa_deta": self.mostly(self.choice("111111234567")),
            "va_custo": self.amount(),
            **overrides,
        }

    def csv(self, rides: list[dict]) -> str:
        records = [
            [row[name] for name in RIDES.columns]
            for row in self.choices(rides, k=self.choice([0, 25, 25, 40]))
        ]
        for record in self.sample(records, len(records) // 4):
            record[self.randrange(len(record))] = self.choice(CSV_EDGE_CASES)
        records += [
            ["made up"] * self.choice([1, 25, 27])
            for _ in range(self.choice([0, 0, 0, 3, 99, 100]))
        ] + [[]]
        self.shuffle(records)
        return csv_text(
            records,
            self.choice(["\n", "\r\n"]),
            self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )

    def archive(self, archive_id: int, rides: list[dict]) -> dict:
        member_name = self.choice(["corridas.csv"] * 9 + ["CORRIDAS.CSV"])
        content = make_zip(
            {"old/corridas.csv": self.csv(rides), member_name: self.csv(rides)}
        )
        return {
            "archive_id": archive_id,
            "file_name": self.choice(["a.zip", "a.zip", "A.zip", f"{archive_id}.zip"]),
            "downloaded_at": datetime.datetime(2023, 1, self.randint(3, 6)),
            "content": self.choice([content] * 9 + [content[:-30], b""]),
        }

    def json_records(self, count: int, invalid_count: int = 0) -> list[str]:
        records = ["{}"] * invalid_count
        for _ in range(count):
            members = [
                (
                    key,
                    (
                        str(value)
                        if isinstance(value, Decimal)
                        else json.dumps(value, ensure_ascii=self.random() < 0.5)
                    ),
                )
                for key, value in self.expense().items()
                if self.random() < 0.97
            ]
            if self.random() < 0.5:
                key = self.choice(
                    [
                        *EXPENSES.columns,
                        *["va_custo", "no_natureza_despesa_deta", "VA_CUSTO"] * 5,
                    ]
                )
                members.append((key, self.choice(JSON_EDGE_CASES)))
            self.shuffle(members)
            separator = self.choice([",", ", ", ",\r\n  "])
            records.append(
                "{"
                + separator.join(f'"{key}": {value}' for key, value in members)
                + "}"
            )
        return records

    def json_file(self) -> str:
        records = self.json_records(
            self.choice([0, 8, 15]), self.choice([0, 0, 0, 0, 18, 19, 20])
        )
        content = self.choice(
            [
                "[" + ",".join(records) + "]",
                " ".join(records),
                "\n".join(records) + "\n",
            ]
        )
        return self.choice(
            [content] * 6
            + [content[:-9], content + ' {"a": NaN} {}', content + " 7 {}"]
        )

    def responses(self, fetches: int) -> list[dict]:
        rows = []
        for _ in range(fetches):
            year, month = self.choice([(2023, 1), (2023, 1), (2022, 12)])
            fetched_at = datetime.datetime(
                2023, 1, self.randint(3, 6), microsecond=self.randint(0, 1)
            )
            fetch = {
                "organizacao": self.choice("abcdeA"),
                "ano": year,
                "mes": month,
                "fetched_at": fetched_at,
            }
            last_offset = self.choice([0, 2, 4, 6])
            for offset in [
                *range(0, last_offset + 1, 2),
                *self.choices(range(-1, 8), k=self.choice([0, 0, 2])),
            ]:
                rows.append(
                    fetch
                    | {"page_offset": offset}
                    | self.answer(has_more=offset < last_offset)
                )
        return [
            row | {"response_id": row_id}
            for row, row_id in zip(rows, self.sample(range(len(rows)), len(rows)))
        ]

    def answer(self, has_more: bool) -> dict:
        items = self.json_records(
            self.choice([2] * 12 + [0, 1, 4] if has_more else [0, 1, 2])
        )
        if not has_more:
            items += self.choice(
                [[]] * 6 + [["7", "null", '"{}"', "[{}]"], ["{}"] * 19, ["{}"] * 20]
            )
        body = f'{{"links": [{{"items": 1}}], "items": [{", ".join(items)}], "hasMore": {json.dumps(has_more)}}}'
        failures = [
            (500, body),
            (None, None),
            (200, body[:-1]),
            (200, body + "x"),
            (200, '{"items": [], "hasMore": 0}'),
        ]
        status, body = self.choice(failures) if self.random() < 0.08 else (200, body)
        return {"status_code": status, "body": body}
