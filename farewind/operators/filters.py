"""Filter rows by date or by position in a sort order."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    date_add,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
)


def filter_service_days(
    df: DataFrame, date_col: str | None, days: Collection[date] | None
) -> DataFrame:
    """Keep rows whose date or timestamp column ``date_col`` falls on one of ``days``; ``None`` selects all days.

    A range predicate on the uncast column is also applied, because only that form is pushed down to the file scan.
    """
    if days is None:
        return df
    if not days:
        return df.limit(0)
    column = col(date_col)
    data_type = df.schema[date_col].dataType
    iso_dates = sorted(day.isoformat() for day in days)
    start = lit(iso_dates[0]).cast(data_type)
    end = date_add(lit(iso_dates[-1]), 1).cast(data_type)
    return df.filter(
        (column >= start) & (column < end) & column.cast("date").isin(iso_dates)
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> set[date]:
    """Collect the distinct dates in a date or timestamp column. Dates have low cardinality, so the result is small."""
    return set(df.agg(collect_set(to_date(date_col))).first()[0])


def max_date(df: DataFrame, date_col: str) -> Column:
    """Return the global maximum of ``date_col`` as a scalar subquery."""
    return df.select(F.max(date_col)).scalar()


def filter_latest_date(df: DataFrame, date_col: str) -> DataFrame:
    """Keep rows with the latest date across the whole table, not the latest per key."""
    return df.filter(col(date_col) == max_date(df, date_col))


def preview(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order`` with a 1-based ``row_no``. Each task emits only its local top ``n``."""
    other_cols = [name for name in df.columns if name not in order]
    top_rows_df = (
        df.orderBy(*order)
        .limit(n)
        .agg(sort_array(collect_list(struct(*order, *other_cols))).alias("rows"))
    )
    indexed_df = top_rows_df.select(posexplode("rows").alias("index", "row"))
    return indexed_df.select((col("index") + 1).alias("row_no"), "row.*")
