"""Helpers for aligning DataFrames to a common schema."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Existing columns are unchanged, including their nulls."""
    existing = set(df.columns)
    missing = {name: value for name, value in defaults.items() if name not in existing}
    return df.withColumns(missing) if missing else df


def add_missing_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add any declared columns missing from ``df`` as typed nulls."""
    return apply_defaults(
        df, {name: lit(None).cast(data_type) for name, data_type in columns.items()}
    )


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the declared columns."""
    return add_missing_columns(spark.range(0).limit(0).drop("id"), columns)


def project_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly the declared columns, in order, and cast them to their declared types."""
    return df.select(
        *(col(name).cast(data_type).alias(name) for name, data_type in columns.items())
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` by name, prepending a ``label_col`` column with each input's key. Missing columns are null."""
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
