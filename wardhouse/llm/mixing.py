"""Mix sources to target weights by Poisson resampling of their documents."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from wardhouse.errors import ConfigurationError
from wardhouse.llm.rows import (
    document_key,
    group_key,
    skew_join_groups,
    let,
    pack_rows,
    store,
    unpack_rows,
)


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each source's expected share of the bytes matches its weight.

    See ``compute_sampling_rates`` for the parameters. Adds ``repetition_rate``, ``copy_no``
    (zero-based) and ``shuffle_key``, replacing existing columns with those names. The result is
    sorted by ``shuffle_key``.

    A document's copy count depends only on the seed, its id, its text and its source's rate, so
    the output is deterministic across retries and partitionings. Null ids and texts are hashed like
    other values, and duplicate rows each get the same count. Empty input produces empty output.
    """
    rates = store(
        compute_sampling_rates(docs, weights, temperature, epochs).withColumn(
            "group", group_key("source")
        )
    )
    packed = pack_rows(docs, key=document_key(), group=group_key("source"))
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "key"), 12) + 0.5) / 2.0**52
    copies = (
        skew_join_groups(packed, rates, "group", "rate", "key")
        .withColumn("copies", poisson_quantile(uniform, col("rate")))
        .withColumn(
            "copy_no",
            explode(when(col("copies") > 0, sequence(lit(0), col("copies") - 1))),
        )
    )
    shuffle_key = xxhash64(lit(seed), "key", "copy_no")
    mixed = unpack_rows(
        copies,
        repetition_rate=col("rate"),
        copy_no=col("copy_no"),
        shuffle_key=shuffle_key,
    )
    return mixed.orderBy("shuffle_key")


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the document count (``size``), ``n_bytes``, ``target_share`` and sampling ``rate`` per ``source``.

    A document counts as its UTF-8 bytes plus one for an end-of-document marker. The mixture is
    ``epochs`` times as large as the corpus. Weights are normalized to sum to 1 over the sources
    present, and sources without a weight are excluded from the mixture; null is a valid source.
    If ``weights`` is omitted, a source's weight is its byte count to the power 1 / ``temperature``,
    which upsamples small sources and downsamples large ones.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ConfigurationError(
            "weights and epochs must be finite and not negative, and the temperature positive"
        )
    n_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + 1)
    weight = (
        F.pow("n_bytes", 1 / temperature)
        if weights is None
        else _configured_source_weight(weights)
    )
    source_stats = store(
        docs.groupBy("source")
        .agg(F.count("*").alias("size"), n_bytes.alias("n_bytes"))
        .withColumn("weight", weight)
    )
    total_bytes, total_weight = source_stats.agg(
        F.sum("n_bytes"), F.sum("weight")
    ).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_bytes or 0)) / col("n_bytes")
    return source_stats.select(
        "source", "size", "n_bytes", share.alias("target_share"), rate.alias("rate")
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Counts beyond nine standard deviations are too unlikely to be selected at double precision. The
    remaining probability masses are computed relative to the first to avoid underflow for large means.
    """
    min_count = greatest(floor(mean - 9 * sqrt(mean)), lit(0))
    counts = sequence(min_count + 1, ceil(mean + 9 * sqrt(mean)) + 12)

    def accumulate_cdf(target_mass: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            mass = acc["mass"] * mean / count
            quantile = when(acc["total"] < target_mass, count).otherwise(acc["count"])
            return struct(
                mass.alias("mass"),
                (acc["total"] + mass).alias("total"),
                quantile.alias("count"),
            )

        initial = struct(
            lit(1.0).alias("mass"), lit(1.0).alias("total"), min_count.alias("count")
        )
        return aggregate(counts, initial, step)

    return let(probability * accumulate_cdf(lit(0.0))["total"], accumulate_cdf)["count"]


def _configured_source_weight(weights: Mapping[str | None, float]) -> Column:
    by_source = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit([*by_source]).cast("array<string>"),
        lit([*by_source.values()]).cast("array<double>"),
    )
    source_weight = coalesce(try_element_at(weight_map, col("source")), lit(0.0))
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )
