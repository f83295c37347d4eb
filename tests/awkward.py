"""Small edge-case tables for the tests. All data is synthetic, and much of it is deliberately malformed."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallystar.questionnaire import (
    BRIDGE_NAMES,
    COUNT_COLUMNS,
    DIMENSION_NAMES,
    FACT_COLUMNS,
    ELIGIBILITY_RULES,
    LIST_COLUMNS,
    REQUIRED_ANSWERS,
    REQUIRED_HEADERS,
    SINGLE_ANSWERS,
    UNUSED_ANSWERS,
)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_INTEGER_COLUMNS = ("years_code", "work_exp", *COUNT_COLUMNS)

SCHEMAS = {
    "survey_responses": {
        "response_id": _LONG,
        "delivery_id": _LONG,
        "line_no": _INT,
        "landed_at": _TIME,
        "submitted_at": _TIME,
        "survey_year": _INT,
        **dict.fromkeys((*REQUIRED_ANSWERS, *UNUSED_ANSWERS), _TEXT),
    },
    "export_lines": {"object_key": _TEXT, "line_no": _INT, "line_text": _TEXT},
    "answer_options": {"dimension": _TEXT, "option_id": _LONG, "option_name": _TEXT},
    "option_renames": {"dimension": _TEXT, "old_name": _TEXT, "new_name": _TEXT},
    "fx_rates": {"code": _TEXT, "rate": pa.float64()},
    "fx_snapshots": {"fetched_at": _TIME, "payload": _TEXT},
    "stored_respondents": {
        "row_no": _LONG,
        "survey_year": _INT,
        **dict.fromkeys(FACT_COLUMNS, _TEXT),
        **dict.fromkeys(_INTEGER_COLUMNS, _INT),
        "response_id": _LONG,
        "comp_total_usd": pa.float64(),
    },
    "stored_bridges": {"response_id": _LONG, "bridge": _TEXT, "option_id": _LONG},
    "erasure_requests": {"response_id": _LONG, "requested_at": _TIME},
    "option_merges": {
        "dimension": _TEXT,
        "old_option_id": _LONG,
        "new_option_id": _LONG,
    },
}

START = datetime(2025, 3, 28, 12)

# The IDs are non-contiguous, and the last two names sort differently by code point and by UTF-16 code unit.
_OPTIONS = {
    1: "Go",
    2: "Rust",
    3: 'Kit, "Lite"',
    7: "Café",
    70: " padded\r\nname\r",
    -2: "\uff5e",
    2**40: "😀",
}
_ITEMS = (
    *_OPTIONS.values(),
    "Go",
    " Go ",
    "Rust",
    "go",
    "Go\t",
    "Rsut",
    "Cafe\u0301",
    "😀😀",
    "NA",
    " NA",
    "",
    "x" * 99,
)
_OLD_NAMES = ("old 0", "old 5", "old 8", "loop a", "dead end", "fork")
_LABELS = (
    "North",
    "North",
    "North",
    "South",
    "South",
    "north",
    " North",
    "",
    "NA",
    None,
    'a,"b"\\\n',
    "\uff5e",
    "😀",
)
_AMOUNTS = (
    *(
        "5e4",
        "1.5E3",
        "1E5",
        ".5",
        "6.",
        "-5.9",
        "0",
        " 7 ",
        "\v8\t",
        "+12",
        "1000000",
        "1000001",
        "1e400",
        "1e308",
    ),
    *(
        "-1e308",
        "9" * 30,
        "1_000",
        "1,000",
        "5.0d",
        "inf",
        "nan",
        "None",
        "NA",
        "",
        None,
        "٤٥",
        "12\n",
        "\xa012",
        ".",
    ),
)
_CURRENCIES = (
    "EUR\tEuro",
    "  EUR",
    "usd",
    "NA",
    "NA dollar",
    "",
    "  ",
    None,
    *"ZERO NULL NAN INF NEG TINY".split(),
)
_YEARS = (
    *(
        "3",
        "12.7",
        "007",
        "1e1",
        "1E1",
        "-1",
        " 4\n",
        "0.9999996",
        "-0.4",
        "2147483647.9",
        "2147483648",
        "-2147483648",
    ),
    *("0e99", "1e-999999999", "1e999999999", "5-9", "Over 50", "NA", "", None, "5d"),
)
_RATES = {
    "USD": 1.0,
    "EUR": 0.93,
    "NA": 3.0,
    "ZERO": 0.0,
    "NULL": None,
    "NAN": math.nan,
    "INF": math.inf,
    "NEG": -1.0,
}
_PAYS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -5.0,
    0.001,
    1e6,
    1_000_000.01,
    50_000.0,
    50_000.0,
    50_000.0,
)
_PAYLOADS = (
    '{"base": "USD", "rates": {"USD": 1, "EUR": 0.91}}',
    ' {\n"rates": {"EUR": 9.7e-1, "NA": "3", "ZERO": 0, "NULL": null, "NEG": -1, "usd": true, ".": 2}, "base":"USD"} ',
    '{"base": "USD", "rates": {"EUR": 0.53}} trailing',
    '{"base": "USD", "rates": {"EUR": 0.59}}]',
    '{"base": "USD", "rates": {"EUR": 0.61}}}',
    '{"base": "USD", "rates": {"EUR": 0.67, "USD"',
    '[{"base": "USD", "rates": {"EUR": 0.71}}]',
    "{'base': 'USD', 'rates': {'EUR': 0.73}}",
    '{"base": "EUR", "rates": {"USD": 1.1}}',
    '{"base": "USD", "rates": [1, 2]}',
    '{"base": "USD", "rates": {}}',
    '{"base": "USD", "rates": {"EUR": 0.89, "TINY": 1e-300, "NAN": {"x": 1}, "INF": [1]}}',
    "",
    None,
)


def write_tables(folder: Path, **tables: list[dict | tuple]) -> str:
    """Write every table to ``folder`` as Parquet; omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
            for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), folder / f"{name}.parquet"
        )
    return str(folder)


def make_response(
    response_id: int,
    delivery_id: int = 1,
    line_no: int | None = None,
    **overrides: object,
) -> dict:
    """Build a valid response row with compensation of 50,000 USD, then apply ``overrides``."""
    return {
        "response_id": response_id,
        "delivery_id": delivery_id,
        "line_no": response_id if line_no is None else line_no,
        "landed_at": START,
        "survey_year": 2025,
        **{
            column: allowed_values[0]
            for column, allowed_values in ELIGIBILITY_RULES.items()
        },
        "currency": "USD dollar",
        "comp_total": "50000",
        **overrides,
    }


def format_csv_line(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def make_export_lines(
    rows: list[dict], columns: list[str] | None = None, quoting: int = csv.QUOTE_MINIMAL
) -> list[str]:
    """Serialize the rows as CSV export lines, starting with the header."""
    columns = columns or list(REQUIRED_HEADERS)
    records = [
        [REQUIRED_HEADERS.get(column, column) for column in columns],
        *(map(row.get, columns) for row in rows),
    ]
    return [
        format_csv_line(list(record), quoting).replace("\r", " ").replace("\n", " ")
        for record in records
    ]


HEADER, LINE = make_export_lines(
    [make_response(1, language_worked="Go", country='Isle, "North"')]
)


def write_landing_file(
    folder: Path, object_key: str, lines: list[str], ending: str = "\n"
) -> Path:
    """Write the lines to a file in the landing folder and return its path."""
    path = folder / object_key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    return path


def make_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    responses = _generate_responses(rng)
    dimensions = (*(name for name in DIMENSION_NAMES if name != "IDE"), "Elsewhere")
    rename_chain = [(f"old {step}", f"old {step + 1}") for step in range(9)] + [
        ("old 9", "Rust")
    ]
    renames = [
        *rename_chain,
        ("loop a", "loop b"),
        ("loop b", "loop a"),
        ("dead end", "gone"),
        ("Go", "Rust"),
    ]
    renames += [
        ("fork", "Rust"),
        ("fork", "Go"),
        ("fork", None),
        (None, "Go"),
        ("fork", "Go"),
    ]
    snapshots = [
        (START + timedelta(hours=10 * i), payload)
        for i, payload in enumerate(_PAYLOADS * 2, 1)
    ]
    fact_rows, bridge_rows = _generate_star(rng)
    return {
        "survey_responses": responses,
        "export_lines": _generate_export_lines(rng, responses),
        "answer_options": [
            (dimension, *option)
            for dimension in dimensions
            for option in _OPTIONS.items()
        ],
        "erasure_requests": [
            *((response_id, START) for response_id in range(-20, 40, 3)),
            (7, None),
            (8, None),
            (10**12, START),
        ],
        "option_merges": [
            *(
                ("DevWorkflow", *merge)
                for merge in [
                    (1, 2),
                    (1, 3),
                    (2, 7),
                    (2, 7),
                    (70, 7),
                    (3, 3),
                    (7, 99),
                    (65, 1),
                ]
            ),
            *(
                ("OS", *merge)
                for merge in [(1, 2), (2, 3), (3, 1), (7, 1), (-2, 2**40)]
            ),
            ("Unknown", 1, 2),
        ],
        "option_renames": [
            (name, *rename)
            for name in ("Database", "DevWorkflow", None)
            for rename in renames
        ],
        "fx_rates": [*_RATES.items(), ("TINY", 1e-300)],
        "fx_snapshots": snapshots + snapshots[:3],
        "stored_respondents": fact_rows,
        "stored_bridges": bridge_rows,
    }


def _generate_responses(rng: random.Random) -> list[dict]:
    def sample_list_answer() -> str | None:
        return (
            ";".join(rng.choices(_ITEMS + _OLD_NAMES, k=rng.randrange(6)))
            if rng.random() < 0.95
            else None
        )

    def sample_value(default: object, alternatives: tuple) -> object:
        return default if rng.random() < 0.75 else rng.choice(alternatives)

    rows: list[dict] = []
    for i in range(240):
        answers = {
            column: rng.choice(_LABELS)
            for column in (*SINGLE_ANSWERS, *UNUSED_ANSWERS)
            if column not in ELIGIBILITY_RULES
        }
        answers |= {
            column: sample_list_answer()
            for column in (*LIST_COLUMNS, *UNUSED_ANSWERS[:3])
        }
        answers |= {
            "years_code": rng.choice(_YEARS),
            "work_exp": _YEARS[i % len(_YEARS)],
        }
        answers["comp_total"] = (
            str(rng.randrange(10**5)) if i % 3 else _AMOUNTS[i // 3 % len(_AMOUNTS)]
        )
        answers["currency"] = sample_value(
            rng.choice(("USD dollar", "EUR euro")), _CURRENCIES
        )
        rule_column = rng.choice(list(ELIGIBILITY_RULES))
        answers[rule_column] = sample_value(
            rng.choice(ELIGIBILITY_RULES[rule_column]),
            (
                None,
                ELIGIBILITY_RULES[rule_column][0].lower(),
                f"{ELIGIBILITY_RULES[rule_column][0]};Student",
            ),
        )
        response_id = rng.randrange(-20, 160)
        if rows and rng.random() < 0.3:
            original = rng.choice(rows[-4:])
            answers = {column: original[column] for column in REQUIRED_ANSWERS}
            answers |= (
                {rng.choice(LIST_COLUMNS): sample_list_answer()}
                if rng.random() < 0.6
                else {}
            )
            response_id = sample_value(2**60 + i, (original["response_id"],))
        delivery_id = rng.randrange(8)
        landed_at = START + timedelta(hours=10 * delivery_id**2)
        submitted_at = landed_at - timedelta(
            hours=rng.choice((-1, 2, 168)), microseconds=rng.randrange(2)
        )
        timestamps = {
            "landed_at": landed_at,
            "submitted_at": sample_value(submitted_at, (None,)),
        }
        rows.append(
            make_response(
                response_id,
                delivery_id,
                i,
                survey_year=2024 + i % 2,
                **timestamps,
                **answers,
            )
        )
    all_options_response = make_response(
        900, 7, **dict.fromkeys(LIST_COLUMNS, ";".join(_OPTIONS.values()))
    )
    return [*rows, *rng.choices(rows, k=30), all_options_response]


def _generate_export_lines(rng: random.Random, responses: list[dict]) -> list[tuple]:
    def sample_rows() -> list[dict]:
        return rng.sample(responses, 25)

    columns = list(REQUIRED_HEADERS)
    header, line = make_export_lines([make_response(7, language_worked="Go")])
    malformed_lines = [
        "",
        " ",
        header,
        line[:-3],
        line[1:],
        f"x{line}",
        *(line + suffix for suffix in (",", '"a', '"a"b', 'a"b')),
    ]
    files = {
        "raw-data/plain.csv": [
            *make_export_lines(sample_rows()),
            *malformed_lines,
            line,
            line,
            "1" * 18 + line,
            f'{line}"\\""\0"',
        ],
        "raw-data/deep/a b+c%20:[é]*.csv": make_export_lines(
            sample_rows(), rng.sample([*columns, "extra", "extra"], 38)
        ),
        "raw-data/_quoted.csv": make_export_lines(
            sample_rows(), columns[::-1], csv.QUOTE_ALL
        ),
        "raw-data/only header.csv": [header],
        "raw-data/lacking.csv": make_export_lines(sample_rows(), columns[2:]),
        "raw-data/repeating.csv": make_export_lines(
            sample_rows(), [*columns, "age", "country", "age"]
        ),
        "raw-data/broken header.csv": [f'{header},"open', line],
        "raw-data/blank header.csv": ["", header, line],
        "raw-data/upper.CSV": [header, line],
        "../outside.csv": [header, line],
    }
    files["raw-data/_quoted.csv"][0] = "\ufeff" + files["raw-data/_quoted.csv"][0]
    files["raw-data/plain (copy).csv"] = files["raw-data/plain.csv"]
    return [
        (object_key, 3 * i, text)
        for object_key, lines in files.items()
        for i, text in enumerate(lines, 1)
    ]


def _generate_star(rng: random.Random) -> tuple[list[dict], list[tuple]]:
    fact_rows = []
    for row_no in rng.sample(range(1000), 300):
        row = {column: rng.choice(_LABELS) for column in FACT_COLUMNS}
        row |= {
            column: rng.choice((None, -1, 0, 1, 2, 4, 5, 33))
            for column in _INTEGER_COLUMNS
        }
        row |= {
            "currency": rng.choice(("USD", *_CURRENCIES)),
            "comp_total": rng.choice(("50000", *_AMOUNTS)),
        }
        pay = (
            round(rng.lognormvariate(10.8, 0.4), 2)
            if rng.random() < 0.7
            else rng.choice(_PAYS)
        )
        row |= {
            "row_no": row_no,
            "response_id": rng.randrange(-150, 60),
            "comp_total_usd": pay,
            "cloud_count": 3,
        }
        fact_rows.append(
            row
            | {
                "survey_year": rng.choice((2021, 2023, 2024)),
                "industry": "One and only",
            }
        )
    bridge_rows = [
        (
            rng.randrange(-140, 80),
            rng.choice((*BRIDGE_NAMES, "Unknown")),
            rng.choice((*_OPTIONS, 1, 1, 2, 65)),
        )
        for _ in range(6000)
    ]
    for i, (currency, pay) in enumerate(
        [("USD", 40_000.0)] * 10 + [("JPY yen", 270.0), ("EUR", 43_000.0)], 1000
    ):
        overrides = {
            "country": "East",
            "currency": currency,
            "comp_total": "40000",
            "comp_total_usd": pay,
        }
        fact_rows.append(fact_rows[1] | {"row_no": i, "response_id": i, **overrides})
    all_options_response_id = fact_rows[0]["response_id"]
    return fact_rows, bridge_rows + [
        (all_options_response_id, bridge, option_id)
        for bridge in BRIDGE_NAMES
        for option_id in _OPTIONS
    ]
