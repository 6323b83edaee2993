"""Splittable, order-preserving reader for publisher CSV files with multiline fields.

Spark's CSV reader cannot split a file in ``multiLine`` mode, so each split is read as plain lines
here. A split depends on earlier splits only for its initial quote state and their record count,
so only one row per split is ever collected and broadcast.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    last,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)

from wardhouse.errors import ContractError
from wardhouse.functions.text import normalize_headers
from wardhouse.sources import csv_text
from wardhouse.sources.literals import create_local_dataframe
from wardhouse.sources.scratch import materialize

_SPLIT_KEY = ["file", "start"]


def read_published_csv(
    spark: SparkSession, path: str, has_comments: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into snake_case string columns.

    Later records supersede earlier ones, so ``line_no`` numbers them from 1, ordered by file name and
    position in the file. Empty fields are null. A file that ends inside quotes raises ``ContractError``.
    """
    text = col("text")
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("value").alias("text"),
    )
    is_comment = text.startswith("#") & lit(has_comments)
    opens_quote = ~is_comment & csv_text.ends_inside_quotes(text)
    records_df = (
        lines_df
        if lines_df.filter(opens_quote).isEmpty()
        else _merge_multiline_records(lines_df, opens_quote)
    )
    records_df = records_df.withColumn(
        "text", when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    )
    indexed_df = materialize(
        records_df.filter((text != "") & ~is_comment).withColumn(
            "id", monotonically_increasing_id()
        )
    )

    header, offsets_df = _compute_split_offsets(indexed_df)
    names = (
        spark.range(1, numPartitions=1)
        .select(normalize_headers(lit(header)))
        .first()[0]
        if header
        else []
    )
    joined_df = indexed_df.join(broadcast(offsets_df), _SPLIT_KEY)
    parsed_df = joined_df.filter("id >= first").select(
        expr("id + shift AS number"), csv_text.fields(text).alias("fields")
    )
    columns = {
        name: csv_text.field_at(col("fields"), lit(names.index(name) + 1))
        for name in names
    }
    columns.pop("line_no", None)
    return parsed_df.select(
        col("number").alias("line_no"),
        *(column.alias(name) for name, column in columns.items()),
    )


def _compute_split_offsets(records_df: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the header and, per split, the ``first`` data record ID and the ``shift`` from IDs to record numbers."""
    id_ranges_df = records_df.groupBy(*_SPLIT_KEY).agg(
        F.min("id").alias("id"), count("*").alias("size")
    )
    fields = transform(csv_text.fields(col("text")), csv_text.unquote)
    splits_df = (
        records_df.select("id", "text")
        .join(broadcast(id_ranges_df), "id")
        .select(*_SPLIT_KEY, "id", "size", fields)
    )
    header, offsets, total_records = [], [], 0
    for file, file_splits in groupby(sorted(splits_df.collect()), lambda row: row.file):
        for split_index, (_, start, first_id, record_count, first_fields) in enumerate(
            file_splits
        ):
            if split_index == 0:
                header = header or first_fields
                first_id = first_id + 1
                record_count = record_count - 1
                if first_fields != header:
                    raise ContractError(
                        f"{file} has other headings than the files before it"
                    )
            offsets.append((file, start, first_id, total_records + 1 - first_id))
            total_records += record_count
    return header, create_local_dataframe(
        records_df.sparkSession,
        offsets,
        "file string, start long, first long, shift long",
    )


def _merge_multiline_records(lines_df: DataFrame, opens_quote: Column) -> DataFrame:
    """Merge lines into one row per record, ordered within the split where the record starts.

    Each line preserves, toggles or unconditionally sets the quote state. Every split is evaluated
    for both possible initial states, and the actual state is then resolved on the driver.
    """
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("id")
    transitions_df = lines_df.withColumns(
        {
            "id": monotonically_increasing_id(),
            "opens": opens_quote,
            "stays_open": csv_text.ends_inside_quotes(concat(lit('"'), "text")),
        }
    )
    last_reset = last(
        expr("if(opens = stays_open, int(opens) - flips, NULL)"), True
    ).over(split_window)
    starts_record = [
        lag(col("is_open")[state], 1, state).over(split_window) == 0 for state in (0, 1)
    ]
    line_states_df = materialize(
        transitions_df.withColumn(
            "flips", count_if(expr("opens AND NOT stays_open")).over(split_window)
        )
        .withColumn(
            "is_open",
            array(
                *(pmod(coalesce(last_reset, lit(n)) + col("flips"), 2) for n in (0, 1))
            ),
        )
        .withColumn("begins", array(*starts_record))
        .withColumn(
            "head",
            array(
                *(
                    F.max(when(col("begins")[n], col("id"))).over(split_window)
                    for n in (0, 1)
                )
            ),
        )
        .select(*_SPLIT_KEY, "id", "text", "is_open", "head")
    )
    end_states_df = line_states_df.groupBy(*_SPLIT_KEY).agg(
        max_by("is_open", "id"), max_by("head", "id")
    )
    initial_states = []
    for file, file_splits in groupby(
        sorted(end_states_df.collect()), lambda row: row.file
    ):
        state, last_record_id = 0, None
        for _, start, is_open, record_ids in file_splits:
            initial_states.append((file, start, state, last_record_id))
            state, last_record_id = is_open[state], (
                last_record_id if record_ids[state] is None else record_ids[state]
            )
        if state:
            raise ContractError(f"{file} ends inside a quoted field")
    initial_states_df = create_local_dataframe(
        lines_df.sparkSession,
        initial_states,
        "file string, start long, state int, carried long",
    )
    sorted_lines = sort_array(collect_list(struct("start", "id", "text")))
    return (
        line_states_df.join(broadcast(initial_states_df), _SPLIT_KEY)
        .groupBy("file", expr("coalesce(head[state], carried) AS record"))
        .agg(
            F.min("start").alias("start"),
            array_join(sorted_lines["text"], "\n").alias("text"),
        )
        .repartition(*_SPLIT_KEY)
        .sortWithinPartitions(*_SPLIT_KEY, "record")
        .drop("record")
    )
