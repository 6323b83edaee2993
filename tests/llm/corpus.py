"""Helpers for building small synthetic test corpora and inspecting results."""

import random
import re
import string

from pyspark.sql.functions import lit

from wardhouse.sources.literals import create_local_dataframe

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "count",
    "group",
    "rate",
    "position",
    "words",
    "digest",
    "salt",
    "number",
    "a.b",
    "x y",
]


def documents(spark, records, partitions=3):
    """Build a documents DataFrame from texts (ids start at 0) or from (id, text[, language[, source]]) tuples."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(records)
    ]
    padded_records = [(*row, *("en", "web")[len(row) - 2 :]) for row in records]
    return create_local_dataframe(
        spark, padded_records, "doc_id long, text string, lang string, source string"
    ).repartition(partitions)


def with_conflicting_columns(df, *extra_columns):
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def generate_words(count, seed):
    """Generate random words. Duplicates are possible but rare."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows(df):
    return df.toArrow().to_pylist()


def tuples(df, *columns):
    """Collect rows as sorted tuples, with nulls last."""
    records = [
        tuple(row.values()) for row in rows(df.select(*columns) if columns else df)
    ]
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
