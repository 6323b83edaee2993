"""Input tables for the tests. All names, values and deliberately corrupted text are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from hashlib import sha256
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# The columns of each input table. Columns not listed in TYPES are strings.
COLUMNS = {
    "hospital_activity": "line_no entity iso_code date indicator value fetched_at",
    "republished_activity": "line_no entity iso_code date indicator value fetched_at",
    "country_codes": "line_no name alpha_2 alpha_3 country_code region sub_region intermediate_region",
    "location_overrides": "line_no source_code location_name location_type parent_iso_alpha_3 region sub_region "
    "has_population_data",
    "population_estimates": "line_no country_name country_code year value",
    "source_registry": "source_name feed url enabled expected_columns min_rows publisher format landing_file",
    "landing_files": "file_id run_id source_name fetched_at landing_path content",
    "ingestion_manifest": "line_no line",
    "quality_history": "result_no run_id executed_at test_name model test_type severity status failing_rows "
    "duration_seconds",
}
TYPES = {
    **dict.fromkeys(
        ["line_no", "file_id", "min_rows", "result_no", "failing_rows"], pa.int64()
    ),
    "fetched_at": pa.timestamp("us"),
    "enabled": pa.bool_(),
    "expected_columns": pa.list_(pa.string()),
    "duration_seconds": pa.float64(),
}

BEDS = "Daily hospital bed occupancy"
ICU_BEDS = "Daily ICU bed occupancy"
ADMISSIONS = "Weekly hospital patient admissions"
ACTIVITY_HEADERS = ["entity", "iso_code", "date", "indicator", "value"]


def write(folder: Path, **table_data) -> str:
    """Write each input table as Parquet from the given tuples or Arrow table. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in {*COLUMNS, *table_data}:
        rows = table_data.get(name, [])
        pq.write_table(
            rows if isinstance(rows, pa.Table) else as_arrow(name, rows),
            folder / f"{name}.parquet",
        )
    return str(folder)


def as_arrow(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [(column, TYPES.get(column, pa.string())) for column in COLUMNS[name].split()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def load_metadata_tables(folder: Path | str) -> dict[str, pa.Table]:
    """Load the quality check definitions and model documentation from a folder."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet")
        for name in ("quality_checks", "model_docs")
    }


def add_line_numbers(rows, step: int = 1) -> list[tuple]:
    return [(step * number, *row) for number, row in enumerate(rows, 1)]


def line(
    line_no: int,
    day: str,
    value,
    label: str = BEDS,
    code: str = "XAV",
    fetched: str = "2021-06-01",
) -> tuple:
    """Build one row of the activity feed."""
    return (
        line_no,
        "Avrelune",
        code,
        day,
        label,
        str(value),
        datetime.fromisoformat(fetched),
    )


def clean() -> dict[str, list[tuple]]:
    """Build single-country feeds that pass all quality checks except those that require more data."""
    reports = [
        (f"2021-03-{day:02d}", value, label)
        for day in range(1, 11)
        for label, value in ((ICU_BEDS, 2 * day), (f"{ICU_BEDS} per million", day))
    ]
    return {
        "hospital_activity": [
            line(number, *report) for number, report in enumerate(reports, 1)
        ],
        "country_codes": [
            (1, "Avrelune", "XA", "XAV", "001", "Meridath", "Inner Meridath", None)
        ],
        "population_estimates": [(1, "Avrelune", "XAV", "2021", "2000000")],
    }


def awkward() -> dict[str, list[tuple]]:
    """Build edge-case tables with nulls, ties, duplicates, hot keys and malformed text, in random row order."""
    rng = random.Random(7)
    registry, files = _make_landing_rows()
    table_data = {
        "hospital_activity": add_line_numbers(_make_activity_rows(rng), 3),
        "country_codes": add_line_numbers(_COUNTRIES),
        "location_overrides": add_line_numbers(_OVERRIDES),
        "population_estimates": add_line_numbers(_POPULATION),
        "source_registry": registry,
        "landing_files": files,
        "ingestion_manifest": add_line_numbers(
            (text,) for text in _make_manifest_lines(files)
        ),
        "quality_history": _make_history_rows(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in table_data.items()}


_COUNTRIES = [
    (" Avrelune\u00a0", "NA", "XAV\t", "001", "Meridath", "Inner Meridath", None),
    ("Avrelune again", "XX", "XAV", "001", "Quellmar", "Outer Quellmar", "Basin"),
    ("Brython", None, "XBR", "002", " ", None, ""),
    (None, "XC", "XCL", None, "Meridath", "Outer Meridath", " Basin "),
    ("Brython", "XD", "XDM", "004", "Quellmar", "Inner Meridath", None),
    ("Silent", "XS", "\U0001d54fSI", "005", "Quellmar", "Outer Quellmar", None),
    ("Wide", "XW", "ＸWI", "006", "Unknown", "Outer Quellmar", None),
    ("No code", "XN", None, "007", "Quellmar", None, None),
    ("Blank code", "XN", "\u3000", "008", "Quellmar", None, None),
]

_OVERRIDES = [
    (
        "PUB_A",
        'North, "Upper"\r\nBrython',
        "Sub-national",
        "XBR",
        "Meridath",
        "Inner Meridath",
        " TRUE\u00a0",
    ),
    ("PUB_A", "North again", "Sub-national", "XAV", "Quellmar", None, "yes"),
    ("PUB_B", "South", "Sub-national", "XBR", None, None, None),
    ("XAV", "Avrelune by hand", "Sub-national", "XBR", "Meridath", None, "false"),
    (" xzz ", "Padded", "Planet", "", "", "", ""),
    (None, "No code", None, "XAV", "Meridath", None, "true"),
    ("", "Empty code", "", None, "Meridath", None, "true"),
    ("LOST", "Lost", "Sub-national", "GONE", "Meridath", None, "false"),
    ("SELF", "Own parent", "Sub-national", "SELF", "Meridath", None, "false"),
    ("INTO", "Leads into a ring", "Sub-national", "RING0", "Meridath", None, "false"),
    *(
        (f"RING{n}", "Ring", "Sub-national", f"RING{(n + 1) % 3}", None, None, None)
        for n in range(3)
    ),
    *(
        (
            f"DEEP{n}",
            "Deep",
            "Sub-national",
            f"DEEP{n - 1}" if n else "PUB_A",
            None,
            None,
            None,
        )
        for n in range(20)
    ),
]

_POPULATION = [
    ("Avrelune", "XAV", "2021", "1000000"),
    ("Avrelune", " XAV ", "2021.0", "2000000.5"),
    ("Avrelune", "XAV", "2021", "n/a"),
    ("Avrelune", "XAV", "2.022e3", "2100001.5"),
    ("Brython", "XBR", "2018", "1900000"),
    ("Brython", "XBR", "2020", "0.4"),
    ("Brython", "XBR", "2022", "-5"),
    ("Brython", "XBR", "2023", "2000000"),
    (None, "XCL", "2021", "0.5"),
    (None, "XCL", "2022", "1e18"),
    ("Brython", "XDM", "2021", "3000000"),
    ("Brython", "XDM", "2022", "3000001"),
    ("World", "WLD", "2021", "9e9"),
    ("Lower case", "xav", "2021", "7"),
    *(
        ("Avrelune", "XAV", year, "5")
        for year in ("FY21", "2021.5", "0", "10000", "", None)
    ),
    ("No code", None, "2021", "5"),
]

_EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "NA",
    "NaN",
    "inf",
    "1e999",
    "<5",
    "1,204",
    "12d",
    "0x10",
    "１２",
    "1 2",
    ".",
    "-7",
]
_EDGE_CASE_VALUES += [".5", "5.", "+1.2E+01", "\u200312\u0085", "0", "90000"]
_EDGE_CASE_DATES = [
    None,
    "",
    "2021",
    "2021-2-3",
    "2021-02-30",
    "2021-13-01",
    "1677-12-31",
    "2262-01-01",
    "03/02/2021",
]
_EDGE_CASE_DATES += ["2021-12-05T00:00", " 2021-12-05\n", "2019-12-30", "2020-02-29"]
_EDGE_CASE_LABELS = [
    None,
    "\t",
    "Monthly hospital bed occupancy",
    "ICU occupancy, daily",
    "Daily bed occupancy",
]
_EDGE_CASE_LABELS += [
    BEDS.upper(),
    f" {ICU_BEDS}\u00a0",
    "Per million\u2003weekly ICU occupancy, hospital admissions",
]


def _make_activity_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for code in ("XAV", "XBR", "XCL", "XDM", "PUB_A", "PUB_B", "XZZ", "xav", "UNKNOWN"):
        for offset in range(75):
            day = date(2021, 11, 20) + timedelta(offset)
            fetched = datetime(day.year, day.month, day.day) + timedelta(
                rng.choice([0, 1, 1, 1, 2, 15, 40])
            )
            for label in [BEDS, ICU_BEDS] + [ADMISSIONS] * (day.weekday() == 6):
                count = (
                    4
                    if code == "PUB_B"
                    else rng.randint(8, 14) * (3 if 30 <= offset < 42 else 1)
                )
                rate = count / (4 if code == "XDM" and day.year == 2022 else 2)
                is_outage = code == "XBR" and 35 <= offset < 51
                for unit, value in (("", count), (" per million", rate)):
                    if rng.random() > 0.08 and not is_outage:
                        rows.append(
                            [
                                rng.choice([f" {code} land", None]),
                                code,
                                str(day),
                                label + unit,
                                str(value),
                                fetched,
                            ]
                        )
    for column_index, edge_cases in (
        (1, [None, " ", " XAV\u00a0"]),
        (2, _EDGE_CASE_DATES),
        (3, _EDGE_CASE_LABELS),
        (4, _EDGE_CASE_VALUES),
    ):
        for edge_case in edge_cases * 4:
            corrupted_row = list(rng.choice(rows))
            corrupted_row[column_index], corrupted_row[5] = edge_case, rng.choice(
                [datetime(2021, 12, 31), datetime(2024, 8, 1)]
            )
            rows.insert(rng.randrange(len(rows) // 2, len(rows)), corrupted_row)
    # A third of all rows share one hot key, whose value repeatedly changes and reverts.
    for _ in range(len(rows) // 2):
        rows.append(
            [
                "Avrelune",
                "XAV",
                "2021-12-01",
                BEDS,
                rng.choice(["9", "9.0", "11"]),
                rng.choice(rows)[5],
            ]
        )
    rows.append(
        ["Withdrawn", "XAV", "2020-07-01", ADMISSIONS, "3", datetime(2020, 7, 2)]
    )
    rows.append(
        ["Withdrawn", "XAV", "2020-07-01", ADMISSIONS, "-1", datetime(2024, 8, 11)]
    )
    return [tuple(fields) for fields in rows]


def _make_landing_rows() -> tuple[list[tuple], list[tuple]]:
    header = ",".join(ACTIVITY_HEADERS)
    series = "".join(
        f"A,XAV,2021-01-{day:02d},{BEDS},{900 if day == 5 else day}\n"
        for day in range(1, 10)
    )
    returns_header = "Área / Territory,Financial year,Peer group,Stays (№)\n"
    payloads = {
        "busy": [
            f"{header}\n{series}",
            f"{header}\n{series}",
            None,
            f'\ufeff\r\n{header}\r\n"A, ""the""\r\nland",XAV,2021-01-01,{BEDS},"7"\r\n'
            f"\r\nA,XAV,2021-01-02,{BEDS},\r\nshort",
            "",
            "<html>Back soon</html>",
            f'value,indicator,date,iso_code,entity,value,,ﬁle-ref\n NA,{BEDS},2021-01-01,XAV,"",3\n#1,x,y,z\n \n""\n',
            f"{header}\n{series}A,XAV,2021-01-01,{BEDS},-2\nA,XAV,2021-01-02,{BEDS},NA\nA,,2021-01-03,{BEDS},1,extra",
            "",
        ],
        "twin": [f"{header}\n{series}"],
        "shrunk": [f"{header}\n{series}", f"{header}\n"],
        "renamed": [f"{header}\n{series}", f"{header.upper()}\n{series}", "\ufeff\n\n"],
        "disabled": [f"{header}\n{series}"],
        "unregistered": [f"{header}\n{series}"],
        "feedless": ["a,b\n1,2"],
        "by_hand": [
            '\ufeff# a "stray quote\n#\n\nsource_code,location_name,has_population_data\r\n# note\r\n'
            'PUB_A,"two\n# lines", TRUE \nPUB_#,,yes\n #not a comment\n# last',
            "# only a comment",
        ],
        "returns_a": [
            f"{returns_header}XAV,2019-20,A,1",
            f'{returns_header} XAV ,2021–22,A,"12,345"\nXAV,2021-22,B,n.p.\nXAV,2021-22,C,5\nXAV,2021-22,C,6\n'
            'XZZ,2020-21,A,1234567890123\nXAV,2021,A,1\nXAV,2021-22,,1\n\n"Counted at discharge, by ward."\n',
        ],
        "returns_b": [
            "STAYS NO,peer-group,Financial  Year,area territory\n40,C,2021-22,XAV\n"
        ],
    }
    registry = [
        *(
            (name, "activity", f"https://{name}.example", True, ACTIVITY_HEADERS, 2)
            for name in ("busy", "shrunk")
        ),
        ("twin", "activity", None, True, None, None),
        ("renamed", "activity", None, True, ["value", None, "entity"], 0),
        ("disabled", "activity", None, False, [], 0),
        ("unfetched", "activity", None, True, [], 0),
        ("feedless", None, None, True, [], 0),
        ("by_hand", "overrides", None, True, ["source_code"], 1),
        *((name, "returns", None, True, [], 0) for name in ("returns_a", "returns_b")),
    ]
    files = [
        (
            f"run-{n}",
            source,
            datetime(2024, 7, 15) + timedelta(n // 2),
            f"raw/{source}.csv",
            content,
        )
        for source, contents in payloads.items()
        for n, content in enumerate(contents)
    ]
    settings = cycle(
        [
            ("Office", "csv", "a.csv"),
            (None, None, None),
            ("", "", ""),
            ("Office", "csv", None),
        ]
    )
    return [
        (*source, *source_settings)
        for source, source_settings in zip(registry, settings)
    ], add_line_numbers(files, 5)


def _make_manifest_lines(files: list[tuple]) -> list[str | None]:
    def make_entry(source, run_id, fetched, **fields) -> str:
        return json.dumps(
            {
                "source_name": source,
                "run_id": run_id,
                "fetched_at_utc": fetched,
                **fields,
            }
        )

    unchanged_hash = sha256(files[0][-1].encode()).hexdigest()
    valid_entry = make_entry(
        "busy",
        "r1",
        "2024-07-01T05:00:00+00:00",
        bytes_downloaded=100,
        duration_seconds=1,
        attempts=3,
    )
    return [
        valid_entry,
        valid_entry,
        make_entry(
            "busy",
            "r2",
            "2024-07-08T02:00:00+02:00",
            bytes_downloaded=49,
            duration_seconds=2.5,
            from_cache=True,
        ),
        make_entry(
            "busy",
            "r0",
            None,
            bytes_downloaded=200,
            sha256=unchanged_hash,
            content_changed=True,
            extra={"run_id": [1]},
        ),
        make_entry(
            "twin",
            "r1",
            "2024-07-07T23:59:59.5Z",
            sha256=unchanged_hash,
            attempts="many",
            http_status=None,
        ),
        make_entry(
            "twin", "r1", "last week", url='café "quoted"', duration_seconds=[1]
        ),
        make_entry("gone", None, "2024-07-16T00:00:00-05:30"),
        make_entry(None, "r1", "2024-07-16T00:00:00+00:00"),
        " {} ",
        *(
            valid_entry[:-1],
            valid_entry + valid_entry,
            valid_entry + "]",
            valid_entry + " x",
            f"[{valid_entry}]",
            valid_entry.replace('"', "'"),
        ),
        *(None, "", "  ", "null", "42"),
    ]


def _make_history_rows(rng: random.Random) -> list[tuple]:
    results = []
    for run in range(30):
        for check in rng.sample(
            ["grain", "Grain", "volume", "ünique"], rng.randint(2, 4)
        ):
            status, failing_rows = rng.choice(
                [
                    ("pass", 0),
                    ("pass", 0),
                    ("fail", run + 1),
                    ("error", -1),
                    ("PASS", 0),
                ]
            )
            executed_at = f"2024-01-{1 + run // 2:02d}T00:00:00+00:00"
            severity = rng.choice(["error", "warn"])
            results.append(
                (
                    f"run-{run}",
                    executed_at,
                    check,
                    None,
                    "sql",
                    severity,
                    status,
                    failing_rows,
                    rng.choice([0.5, 2.0]),
                )
            )
    history_rows = add_line_numbers(results)
    return history_rows + history_rows[-3:] + history_rows[:1] * 40
