"""Quality filters with adaptive thresholds per language and source.

A fixed cutoff on a signal such as word length only suits one language and one kind of text. Instead,
each signal's quartiles are estimated from a per-group quantile sketch, and outlier documents fail.
The sketch counts values in logarithmic buckets (Masson et al., 2019). Sketches merge by adding
counts, so the result is independent of how the data is partitioned.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    percentile,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wardhouse.llm.rows import (
    document_key,
    group_key,
    skew_join_groups,
    let,
    pack_rows,
    row_no,
    store,
    unpack_rows,
)
from wardhouse.llm.words import WORD
from wardhouse.operators.columns import evaluate_once

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Maximum relative error of a quantile estimated from a sketch.
SKETCH_ERROR = 0.01
BUCKET_RATIO = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]


class QualitySignal(NamedTuple):
    """A ratio of two counts. ``least_spread`` is a floor on the IQR, for when the quartiles nearly coincide."""

    numerator: str
    denominator: str
    least_spread: float
    fails_when_low: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, fails_when_low=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.08),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.05),
}


def evaluate_quality(
    docs: DataFrame, reach: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``failed_signals`` for every row.

    The base rules reject texts with fewer than 20 words, or with over 30% of their words in repeated
    n-grams. The remaining documents determine the thresholds: ``reach`` interquartile ranges beyond
    the quartiles of their language and source. A group with fewer than ``min_documents`` such
    documents falls back to its language's merged sketch, then to the corpus-wide sketch.

    Null text has no words and fails. A null language or source forms its own group. Duplicate rows
    are each counted and returned, a value equal to a threshold passes, and other columns are ignored.
    """
    return _apply_quality_rules(docs, reach, min_documents).select(
        col("key.doc_id"),
        *COUNT_COLUMNS[:5],
        "base_failed",
        "kept",
        "failed_signals",
        *COUNT_COLUMNS[5:],
    )


def drop_low_quality(
    docs: DataFrame, reach: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    failed = _apply_quality_rules(docs, reach, min_documents).filter("NOT kept")
    packed = pack_rows(docs, key=document_key(), group=group_key("lang", "source"))
    return unpack_rows(packed.join(failed, ["key", "group"], "left_anti"))


def compute_text_stats(df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``COUNT_COLUMNS`` statistics, computed over the full text."""
    text = coalesce("text", lit(""))
    tokenized = evaluate_once(
        df,
        words=regexp_extract_all(text, lit(WORD), 0),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
    )
    return tokenized.withColumns(
        {
            "n_words": size("words").cast("long"),
            "word_chars": length(concat_ws("", "words")).cast("long"),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
            "n_repeat_words": _count_repeated_words(col("words")).cast("long"),
            "n_lines": size("lines").cast("long"),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")).cast("long"),
        }
    ).drop("text", "words", "lines")


def build_signal_sketches(text_stats: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count ``documents`` per group, ``signal`` and logarithmic ``bucket``. Zero values go in the null bucket."""
    values = text_stats.select(
        *group_cols, posexplode(_signal_values()).alias("signal", "value")
    )
    bucket = ceil(log("value") / math.log(BUCKET_RATIO))
    return values.groupBy(*group_cols, "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("documents")
    )


def compute_thresholds(
    sketches: DataFrame, group_cols: list[str], reach: float
) -> DataFrame:
    """Merge sketches by ``group_cols`` and return each group's ``size`` and per-signal ``limits``."""
    bucket_value = coalesce(
        F.pow(BUCKET_RATIO, "bucket") * 2 / (BUCKET_RATIO + 1), lit(0.0)
    )
    merged = sketches.groupBy(*group_cols, "signal").agg(
        percentile(bucket_value, [0.25, 0.75], col("documents")).alias("quartiles"),
        F.sum("documents").alias("size"),
    )
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    min_iqr = lit([signal.least_spread for signal in SIGNALS.values()])[col("signal")]
    margin = reach * greatest(q3 - q1, min_iqr)
    limits = struct("signal", (q1 - margin).alias("low"), (q3 + margin).alias("high"))
    return merged.groupBy(*group_cols).agg(
        sort_array(collect_list(limits)).alias("limits"), F.max("size").alias("size")
    )


def _apply_quality_rules(
    docs: DataFrame, reach: float, min_documents: int
) -> DataFrame:
    levels = {"group": group_key("lang", "source"), "language": group_key("lang")}
    keyed_docs = docs.select(
        document_key().alias("key"),
        *(key.alias(name) for name, key in levels.items()),
        "text",
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    text_stats = store(
        compute_text_stats(keyed_docs).select(
            "*", base_failed.alias("base_failed"), row_no()
        )
    )
    sketches = store(
        build_signal_sketches(text_stats.filter("NOT base_failed"), [*levels])
    )

    def compute_level_limits(level: str) -> DataFrame:
        thresholds = compute_thresholds(sketches, [level], reach).filter(
            col("size") >= min_documents
        )
        return thresholds.select(level, col("limits").alias("own"))

    groups = store(text_stats.groupBy(*levels).agg(F.count("*").alias("size")))
    languages = groups.groupBy("language").agg(F.count("*").alias("size"))
    global_limits = compute_thresholds(sketches, [], reach).select("limits").scalar()
    languages = languages.join(compute_level_limits("language"), "language", "left")
    languages = store(languages.withColumn("inherited", coalesce("own", global_limits)))
    groups = skew_join_groups(groups, languages, "language", "inherited", "group").join(
        compute_level_limits("group"), "group", "left"
    )
    groups = store(
        groups.select("group", "size", coalesce("own", "inherited").alias("limits"))
    )

    evaluated = skew_join_groups(
        text_stats, groups, "group", "limits", "row_no"
    ).withColumn("failed_signals", _failed_signals())
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (col("failed_signals") == "")
    )


def _signal_values() -> Column:
    return array(
        *(
            try_divide(signal.numerator, signal.denominator)
            for signal in SIGNALS.values()
        )
    )


def _failed_signals() -> Column:
    """Return the comma-separated names of the signals outside their limits."""
    failures = []
    for index, (name, signal) in enumerate(SIGNALS.items()):
        value = try_divide(signal.numerator, signal.denominator)
        limits = get("limits", index)
        failures.append(
            when(
                (value > limits["high"])
                | ((value < limits["low"]) & signal.fails_when_low),
                name,
            )
        )
    return concat_ws(",", *failures)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Short-circuits to zero if all n-gram hashes are distinct."""
    ngram_count = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), ngram_count)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda start, index: least(
                start - get(positions, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(
            let(let(sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )
