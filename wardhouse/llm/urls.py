"""URL filtering by explicit allow/block rules, falling back to host reputation in the link graph.

Reputable hosts rarely link to bad ones, so trust propagates forward along links from trusted hosts,
and distrust backward from blocked hosts. Both are personalised PageRank scores, computed in one loop.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
    xxhash64,
)

from wardhouse.errors import ConfigurationError
from wardhouse.llm.rows import (
    group_key,
    skew_join_groups,
    skew_join_lookup,
    pack_rows,
    store,
    unpack_rows,
)
from wardhouse.sources.scratch import delete_materialized

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
LINKED_HOST = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)

# Approximate number of links per salt bucket, so that high-degree hosts are spread across tasks.
LINKS_PER_PART = 10_000

# Number of iterations between rank checkpoints.
CHECKPOINT_INTERVAL = 5


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    min_distrust: float = 1.0,
    distrust_ratio: float = 1.0,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule`` and ``verdict``, and its host's ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. If none matches, a host is blocked
    when its distrust is at least ``min_distrust`` and exceeds ``distrust_ratio`` times its trust.
    ``links`` defaults to the links in the pages' ``html``, and ``seeds`` to each host's rule verdicts.
    Keep ``rules`` short; pass large host lists as ``seeds``.

    All input rows are returned, including duplicates, and output columns overwrite those of the same
    name. A null URL, or one without ``://``, gets an empty host and path, scores of 0, and is allowed.
    """
    parsed_df = _apply_rules(
        pack_rows(pages, page_id=col("page_id"), url=col("url")), rules
    )
    hosts_df = store(
        parsed_df.filter("host != ''")
        .groupBy("host")
        .agg(
            *(
                avg(col("ruling").eqNullSafe(verdict).cast("int")).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
    )
    seed_weights_df = hosts_df.unpivot("host", [ALLOW, BLOCK], "verdict", "weight")
    if seeds is not None:
        seed_weights_df = seed_weights_df.withColumn("weight", lit(0.0)).union(
            seeds.select("host", "verdict", "weight")
        )
    scores_df = compute_host_scores(
        extract_host_links(pages) if links is None else links, seed_weights_df
    )
    lookup_df = scores_df.select(
        group_key("host").alias("node"), struct("trust", "distrust").alias("standing")
    )

    joined_df = skew_join_lookup(
        parsed_df.withColumn("node", group_key("host")),
        lookup_df,
        "node",
        "standing",
        "page_id",
    )
    trust, distrust = (
        coalesce(f"standing.{name}", lit(0.0)) for name in ("trust", "distrust")
    )
    link_verdict = when(
        (distrust >= min_distrust) & (distrust > distrust_ratio * trust), BLOCK
    ).otherwise(ALLOW)
    url_columns = {name: col(name) for name in ("host", "path", "rule")}
    return unpack_rows(
        joined_df,
        **url_columns,
        verdict=coalesce("ruling", link_verdict),
        trust=trust,
        distrust=distrust,
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract host-level ``source`` and ``target`` edges from the links in each page's ``html``."""
    targets = array_distinct(regexp_extract_all("html", lit(LINKED_HOST), 1))
    links_df = pages.select(
        _extract_host(col("url")).alias("source"), explode(targets).alias("target")
    )
    return links_df.withColumn("target", _ascii_lower(col("target")))


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.02
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` in ``links`` or ``seeds``, normalised to a mean of 1.

    ``seeds`` has columns ``host``, ``verdict`` and ``weight``. Links are deduplicated; self-links and
    links with a null or empty endpoint are dropped. Random walks restart at the seeds on reaching a
    dangling node. Iteration continues until at most a ``tolerance`` fraction of walks is unfinished.
    If a verdict has no seeds, the corresponding score is 0.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ConfigurationError("the damping and the tolerance lie between 0 and 1")
    valid_links_df = store(
        links.filter("source != target AND '' NOT IN (source, target)")
        .select("source", "target")
        .distinct()
    )
    edges_df = valid_links_df.selectExpr(
        f"stack(2, '{ALLOW}', source, target, '{BLOCK}', target, source) AS (verdict, host, next)"
    )
    valid_seeds_df = seeds.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    )
    node_entries_df = edges_df.selectExpr(
        "verdict", "stack(2, host, 1, next, 0) AS (host, size)", "0D AS weight"
    ).union(
        valid_seeds_df.selectExpr(
            "verdict", "host", "0", "greatest(double(weight), 0D)"
        )
    )
    nodes_df = store(
        node_entries_df.groupBy("verdict", "host")
        .agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
        .withColumn("node", group_key("verdict", "host"))
    )
    ranks_df = _propagate(
        edges_df, nodes_df, damping, math.ceil(math.log(tolerance, damping)) - 1
    )

    ranked_nodes_df = nodes_df.join(ranks_df, "node")
    host_ranks_df = store(
        ranked_nodes_df.groupBy("host")
        .pivot("verdict", [ALLOW, BLOCK])
        .sum("rank")
        .fillna(0.0)
    )
    delete_materialized(valid_links_df, nodes_df, ranks_df)
    means = host_ranks_df.agg(avg(ALLOW), avg(BLOCK)).first()
    trust, distrust = (
        F.round(col(name) / (mean or 1.0), 9)
        for name, mean in zip([ALLOW, BLOCK], means)
    )
    return host_ranks_df.select(
        "host", trust.alias("trust"), distrust.alias("distrust")
    )


def _propagate(
    edges_df: DataFrame, nodes_df: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Iterate ``rank = seed + damping * sum(incoming contributions)`` and return the unnormalised ranks."""
    keyed_edges_df = edges_df.select(
        group_key("verdict", "host").alias("node"),
        group_key("verdict", "next").alias("next"),
    )
    salted_edges_df = store(
        skew_join_groups(
            keyed_edges_df,
            nodes_df.withColumn("degree", col("size")),
            "node",
            "degree",
            "next",
        ).select(
            "node",
            (pmod(xxhash64("next"), ceil(col("degree") / LINKS_PER_PART)) + 1).alias(
                "part"
            ),
            "next",
            (damping / col("degree")).alias("share"),
        )
    )
    seed_ranks_df = nodes_df.selectExpr(
        "node", "weight AS rank", f"ceil(size / {LINKS_PER_PART}) AS parts"
    )
    ranks_df = checkpoint_df = seed_ranks_df
    for iteration in range(1, 1 if salted_edges_df.isEmpty() else iterations + 1):
        salted_ranks_df = ranks_df.filter("parts > 0 AND rank > 0").withColumn(
            "part", expr("explode(sequence(1L, parts))")
        )
        contributions_df = salted_edges_df.join(
            salted_ranks_df, ["node", "part"]
        ).selectExpr("next", "rank * share", "0L")
        ranks_df = (
            seed_ranks_df.union(contributions_df)
            .groupBy("node")
            .agg(F.sum("rank").alias("rank"), F.max("parts").alias("parts"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks_df = store(ranks_df)
            delete_materialized(checkpoint_df)
            checkpoint_df = ranks_df
    delete_materialized(salted_edges_df)
    return ranks_df


def _apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the highest-priority matching ``rule``, and its verdict as ``ruling``."""
    if any(rule.verdict not in (ALLOW, BLOCK) or not rule.host for rule in rules):
        raise ConfigurationError(f"a rule names a host, and says {ALLOW} or {BLOCK}")
    path = coalesce(regexp_extract("url", HOST_AND_PATH, 2), lit(""))
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(_ascii_lower(lit(f".{rule.host}")))
            & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed_df = df.withColumns({"host": _extract_host(col("url")), "path": path})
    return parsed_df.withColumns({"rule": best_match[0], "ruling": best_match[1]})


def _extract_host(url: Column) -> Column:
    return _ascii_lower(coalesce(regexp_extract(url, HOST_AND_PATH, 1), lit("")))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
