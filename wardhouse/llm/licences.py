"""Licence detection: match notices to templates by TF-IDF cosine similarity, then inherit down the directory tree."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wardhouse.errors import ConfigurationError
from wardhouse.llm.licence_templates import RIGHTS_RESERVED, TEMPLATES
from wardhouse.llm.rows import document_key, group_key, let, skew_join_lookup, store
from wardhouse.operators.columns import evaluate_once
from wardhouse.sources.scratch import delete_materialized

# A term is a sequence of letters, or a number such as 2.0.
TERM_PATTERN = r"\p{L}++|\d++(?:\.\d++)?"
LICENCE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?$"
)

# Identifier assigned to a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = tuple(TEMPLATES),
    min_similarity: float = 0.7,
) -> DataFrame:
    """Detect the licence of each file.

    Returns ``doc_id``, ``path``, ``licence``, ``similarity``, ``origin`` and ``licence_doc_id``
    for every input row.

    Every line and paragraph is a candidate header, regardless of position, and licence files are
    also matched in full. A file's best match determines its licence (origin ``header`` or
    ``licence file``); a bare rights-reserved notice ranks below any other match. A file with no
    match inherits from the best licence file in the nearest enclosing directory that has one
    (origin ``inherited``), or gets nulls. Ties are broken by the smallest licence identifier,
    then the smallest ``doc_id``.

    Null text matches no template. A null path inherits nothing, and empty path segments are ignored.
    Duplicate rows are each counted and returned. Other columns are ignored.
    """
    if not templates or not 0 < min_similarity <= 1:
        raise ConfigurationError(
            "a scan needs templates, and a similarity above 0 and at most 1"
        )
    keyed_files = files.select(
        struct(document_key().alias("key"), col("path").alias("path")).alias("file"),
        coalesce(col("path").rlike(LICENCE_FILE_PATTERN), lit(False)).alias(
            "is_licence_file"
        ),
        col("text").alias("text"),
    )
    matches = _find_best_matches(keyed_files, templates, min_similarity)
    fallback_match = when(
        col("is_licence_file"), _sortable_match(lit(UNRECOGNISED), lit(0.0))
    )
    matched = keyed_files.drop("text").join(matches, "file", "left")
    scanned = store(matched.withColumn("match", coalesce("match", fallback_match)))

    direct_match = when(
        col("match").isNotNull(), struct("match", col("file.key").alias("key"))
    )
    resolved_match = coalesce(direct_match, col("inherited"))
    origin = (
        when(col("is_licence_file"), "licence file")
        .when(direct_match.isNotNull(), "header")
        .when(resolved_match.isNotNull(), "inherited")
    )
    return _with_inherited_licence(scanned).select(
        col("file.key.doc_id"),
        col("file.path"),
        resolved_match["match"]["licence"].alias("licence"),
        F.abs(resolved_match["match"]["order"]).alias("similarity"),
        origin.alias("origin"),
        resolved_match["key"]["doc_id"].alias("licence_doc_id"),
    )


def _find_best_matches(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``match`` for each ``file`` that matches a template."""
    file_terms = files.select(
        explode(array_distinct(_extract_terms("text"))).alias("word")
    )
    idf = log((1.0 + files.count()) / (1 + coalesce("n_files", lit(0)))) + 1
    doc_frequencies = store(
        file_terms.groupBy(xxhash64("word").alias("term")).agg(
            count("*").alias("n_files")
        )
    )

    def compute_tfidf(texts: DataFrame) -> DataFrame:
        words = texts.select("passage", explode("words").alias("word"))
        term_counts = store(
            words.groupBy("passage", "word")
            .count()
            .withColumn("term", xxhash64("word"))
        )
        term_stats = skew_join_lookup(
            term_counts, doc_frequencies, "term", "n_files", "passage"
        )
        return store(
            term_stats.select(
                "passage", "word", "n_files", ((1 + log("count")) * idf).alias("weight")
            )
        )

    template_texts = posexplode(lit([text for _, text in templates])).alias(
        "passage", "text"
    )
    template_vectors = compute_tfidf(
        files.sparkSession.range(1)
        .select(template_texts)
        .withColumn("words", _extract_terms("text"))
    )
    unit_weight = col("weight") / sqrt(
        F.sum(F.pow("weight", 2)).over(Window.partitionBy("passage"))
    )
    template_vectors = store(
        template_vectors.select(
            col("passage").alias("template"),
            "word",
            "n_files",
            unit_weight.alias("unit"),
        )
    )

    passages = store(
        _extract_candidate_passages(
            files, _select_prefilter_terms(template_vectors, min_similarity)
        )
    )
    passage_vectors = compute_tfidf(passages.select("passage", "words").distinct())
    norms = passage_vectors.groupBy("passage").agg(
        sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    )
    shared_terms = passage_vectors.join(
        broadcast(template_vectors.drop("n_files")), "word"
    ).groupBy("passage", "template")
    licence = lit([licence for licence, _ in templates])[col("template")]
    best_per_passage = (
        shared_terms.agg(F.sum(col("weight") * col("unit")).alias("product"))
        .join(norms, "passage")
        .withColumn("similarity", F.round(col("product") / col("norm"), 9))
        .filter(col("similarity") >= min_similarity)
        .groupBy("passage")
        .agg(F.min(_sortable_match(licence, col("similarity"))).alias("match"))
    )
    matched = skew_join_lookup(
        passages.drop("words"), best_per_passage, "passage", "match", "file"
    ).filter("match IS NOT NULL")
    best_per_file = store(matched.groupBy("file").agg(F.min("match").alias("match")))
    delete_materialized(doc_frequencies, passages, passage_vectors)
    return best_per_file


def _select_prefilter_terms(
    template_vectors: DataFrame, min_similarity: float
) -> list[str]:
    """Return template terms such that every matching passage contains at least one.

    A template's most frequent terms are excluded as long as together they cannot reach
    ``min_similarity``, so filtering on the remaining terms causes no false negatives.
    """
    frequency_window = Window.partitionBy("template").orderBy(
        desc_nulls_last("n_files"), "word"
    )
    bounds = template_vectors.withColumn(
        "reach", sqrt(F.sum(F.pow("unit", 2)).over(frequency_window))
    )
    return sorted(
        {
            word
            for word, in bounds.filter(col("reach") >= min_similarity - 1e-6)
            .select("word")
            .collect()
        }
    )


def _extract_candidate_passages(
    files: DataFrame, prefilter_terms: list[str]
) -> DataFrame:
    """Return the ``file``, ``passage`` key and ``words`` of each passage that contains a prefilter term."""
    term_array = lit(prefilter_terms).cast("array<string>")
    full_text = array(when(col("is_licence_file"), col("text")))
    passages = array_distinct(
        concat(split("text", "\n"), split("text", r"\n\s*\n"), full_text)
    )
    candidates = files.filter(
        arrays_overlap(_extract_terms("text"), term_array)
    ).select("file", explode(passages).alias("text"))
    filtered = evaluate_once(candidates, words=_extract_terms("text")).filter(
        arrays_overlap("words", term_array)
    )
    return filtered.select("file", group_key("words").alias("passage"), "words")


def _with_inherited_licence(scanned: DataFrame) -> DataFrame:
    """Add ``inherited``: the match and key of the licence file that applies to each file's directory."""
    segments = array_remove(split(regexp_replace("file.path", r"[^/]*\z", ""), "/"), "")
    with_directory = scanned.withColumn("segments", segments).withColumn(
        "directory", group_key("segments")
    )
    directory_licences = (
        with_directory.filter("is_licence_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(struct("match", col("file.key").alias("key"))).alias("inherited"))
    )
    ancestors = let(
        col("segments"),
        lambda path: transform(
            sequence(lit(0), size(path)),
            lambda depth: group_key(F.slice(path, 1, depth)),
        ),
    )
    directories = (
        with_directory.filter("segments IS NOT NULL")
        .select("directory", "segments")
        .distinct()
    )
    directory_ancestors = store(
        directories.select(
            "directory", posexplode(ancestors).alias("depth", "ancestor")
        )
    )
    nearest_licences = (
        skew_join_lookup(
            directory_ancestors,
            directory_licences,
            "ancestor",
            "inherited",
            "directory",
        )
        .filter("inherited IS NOT NULL")
        .groupBy("directory")
        .agg(max_by("inherited", "depth").alias("inherited"))
    )
    return skew_join_lookup(
        with_directory.drop("segments"),
        nearest_licences,
        "directory",
        "inherited",
        "file",
    )


def _sortable_match(licence: Column, similarity: Column) -> Column:
    """Build a match struct whose ascending sort order puts the best match first."""
    is_nonspecific = licence.isin(RIGHTS_RESERVED, UNRECOGNISED)
    return struct(
        is_nonspecific.alias("is_vague"),
        (-similarity).alias("order"),
        licence.alias("licence"),
    )


def _extract_terms(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(TERM_PATTERN), 0)
