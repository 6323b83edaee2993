"""Fuzz tests that check CSV and JSON parsing against Python's csv and json modules, using synthetic text."""

import csv
import io
import json
import random

from pyspark.sql.functions import col, lit, transform

from wardhouse.landing.provenance import parse_manifest
from wardhouse.sources import csv_text
from wardhouse.sources.literals import create_local_dataframe

TEXT_FRAGMENTS = [
    "a",
    "NA",
    " ",
    ",",
    '"',
    "\n",
    "\r\n",
    "\r",
    "#",
    "\\",
    "é",
    "\U0001f3e5",
    "\u2028",
    "\x85",
    "}",
    "]",
]


def random_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 4)))


def parse_csv_contents(spark, contents: list[str]) -> list[list[list[str]]]:
    content = col("content")
    has_comments = lit(False)
    records = transform(
        csv_text.extract_data_records(content, has_comments),
        lambda record: transform(csv_text.fields(record), csv_text.unquote),
    )
    files_df = create_local_dataframe(
        spark, enumerate(contents), "n int, content string"
    )
    parsed_files = files_df.select(
        "n", csv_text.headings(content, has_comments), records
    ).collect()
    return [[header, *data_rows] for _, header, data_rows in sorted(parsed_files)]


def test_csv_round_trips_exactly(spark):
    rng = random.Random(11)
    expected = []
    contents = []
    for _ in range(400):
        expected.append(
            [
                [random_text(rng) for _ in range(rng.randint(1, 4))]
                for _ in range(rng.randint(1, 5))
            ]
        )
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_end = rng.choice(["\n", "\r\n"]) if quoting == csv.QUOTE_ALL else "\r\n"
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(
            expected[-1]
        )
        contents.append(
            rng.choice(["", "\ufeff", "\n"])
            + buffer.getvalue().removesuffix(rng.choice(["", line_end]))
        )
    assert parse_csv_contents(spark, contents) == expected


def test_large_fields_and_records_do_not_cause_stack_overflow(spark):
    long_field = '""x\n' * 100_000
    commas = "," * 100_000
    [[header, record, truncated]] = parse_csv_contents(
        spark, [f'"{long_field}"\n"a"{commas}\n"never closed']
    )
    assert (header, len(record), truncated) == (
        [long_field.replace('""', '"')],
        100_001,
        ['"never closed'],
    )


def test_corrupted_line_is_parsed_only_if_still_a_valid_json_object(spark):
    rng, lines, expected = random.Random(5), [], {}
    for line_no in range(3000):
        valid_json = json.dumps(
            {"url": random_text(rng), "note": [1.5, {"url": None}]}, ensure_ascii=False
        )
        offset = rng.randint(0, len(valid_json))
        line = (
            valid_json[:offset]
            + random_text(rng)[:2]
            + valid_json[offset + rng.choice([0, 0, 1, 99]) :]
        )
        lines.append((line_no, line))
        try:
            expected[line_no] = json.loads(line).get("url")
        except (ValueError, AttributeError):
            continue
    parsed_df = parse_manifest(
        create_local_dataframe(spark, lines, "line_no bigint, line string")
    )
    assert dict(parsed_df.select("line_no", "url").collect()) == expected
