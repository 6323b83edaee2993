"""Build the data dictionary and detect drift between model documentation and the warehouse schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from wardhouse.functions.text import normalize_whitespace
from wardhouse.operators.dedupe import keep_last
from wardhouse.sources.literals import create_local_dataframe

# The layers in which every column must be documented.
DETAILED_LAYERS = ("Dimension", "Fact")

_COLUMN_KEY = ["model", "column_name"]


def dictionary(models: Mapping[str, DataFrame], docs_df: DataFrame) -> DataFrame:
    """Return one row per column of each documented model, with its data type, model row count and description."""
    layers_df, descriptions_df = _latest_doc_entries(docs_df)
    row_counts = [
        df.agg(lit(name).alias("model"), count("*").alias("row_count"))
        for name, df in models.items()
    ]
    description = coalesce(normalize_whitespace(col("description")), lit(""))
    return (
        _live_columns(models, docs_df)
        .join(layers_df, "model")
        .join(reduce(DataFrame.union, row_counts), "model")
        .join(descriptions_df, _COLUMN_KEY, "left")
        .select(
            *_COLUMN_KEY,
            "layer",
            "data_type",
            "row_count",
            when(col("layer").isin(*DETAILED_LAYERS), description).alias("description"),
        )
    )


def find_documentation_drift(
    models: Mapping[str, DataFrame], docs_df: DataFrame
) -> DataFrame:
    """Find undocumented models and columns, and documented columns that no longer exist."""
    layers_df, descriptions_df = _latest_doc_entries(docs_df)
    columns_df = _live_columns(models, docs_df)
    model_names_df = columns_df.select("model").distinct()
    undocumented_df = model_names_df.join(layers_df, "model", "left_anti").select(
        "model", lit(""), lit("model_undocumented")
    )
    detailed_models_df = model_names_df.join(
        layers_df.filter(col("layer").isin(*DETAILED_LAYERS)), "model"
    )
    drift_type = when(isnull("doc_no"), "column_undocumented").when(
        isnull("data_type"), "column_gone"
    )
    comparison_df = columns_df.join(descriptions_df, _COLUMN_KEY, "full").join(
        detailed_models_df, "model", "left_semi"
    )
    return (
        comparison_df.filter(drift_type.isNotNull())
        .select(*_COLUMN_KEY, drift_type.alias("problem"))
        .union(undocumented_df)
    )


def _latest_doc_entries(docs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest model-level and column-level documentation entries."""
    latest_df = keep_last(docs_df, _COLUMN_KEY, ["doc_no"])
    is_model_level = isnull("column_name")
    return latest_df.filter(is_model_level).select("model", "layer"), latest_df.filter(
        ~is_model_level
    ).drop("layer")


def _live_columns(models: Mapping[str, DataFrame], docs_df: DataFrame) -> DataFrame:
    columns = [(name, *column) for name, df in models.items() for column in df.dtypes]
    return create_local_dataframe(
        docs_df.sparkSession,
        columns,
        "model string, column_name string, data_type string",
    )
