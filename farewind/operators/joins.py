"""Skew-tolerant joins.

Nothing here forces a broadcast. Spark broadcasts a side when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, last, struct


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Apply to one side of a join between two tables that grow with the data.

    Spark estimates size from bytes on disk, and history tables compress so well that millions of rows can fall under
    the broadcast threshold.
    """
    return df.hint("merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left equi-join to an aggregated ``lookup_df``, in a form that allows AQE skew join optimization.

    Spark splits a skewed join only if both sides come straight from a shuffle, and an aggregate on the join key
    would feed the join without one. Null-safe equality hashes differently, which forces that shuffle on the lookup
    side. Its null keys are dropped so that, as in any equi-join, null matches nothing.
    """
    key_aliases = {name: f"_table_{name}" for name in keys}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    aliased_lookup_df = lookup_df.dropna(subset=list(keys)).withColumnsRenamed(
        key_aliases
    )
    return df.join(aliased_lookup_df, join_condition, how).drop(*key_aliases.values())


def anti_join_existing(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    non_null_keys: Collection[str] = (),
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in ``existing_df``, using null-safe equality.

    Existing keys are deduplicated before the shuffle. Listing ``non_null_keys`` lets the join reuse that shuffle.
    """

    def key_condition(name: str) -> Column:
        batch_key = col(name)
        existing_key = col(f"_stored_{name}")
        return (
            batch_key == existing_key
            if name in non_null_keys
            else batch_key.eqNullSafe(existing_key)
        )

    existing_keys_df = existing_df.select(
        *(col(name).alias(f"_stored_{name}") for name in keys)
    ).distinct()
    return batch_df.join(
        existing_keys_df, [key_condition(name) for name in keys], "left_anti"
    )


def asof_join(
    df: DataFrame, versions_df: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Left-join each row to the latest version of its key with ``since <= at``.

    ``versions_df`` must have one row per key and ``since``. The distinct lookup timestamps are unioned with the
    versions and forward-filled, so no row matches more than one version, and each key's task sorts distinct
    timestamps rather than all rows. ``df`` is read twice.
    """
    value_columns = [name for name in versions_df.columns if name not in keys]
    probes_df = df.select(*keys, at).distinct()
    history_df = versions_df.select(
        *keys, col(since).alias(at), struct(*value_columns).alias("_version")
    )
    is_probe = col("_version").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(at, is_probe)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches_df = (
        probes_df.unionByName(history_df, allowMissingColumns=True)
        .withColumn("_in_force", last("_version", ignorenulls=True).over(fill_window))
        .filter(is_probe & col("_in_force").isNotNull())
        .select(*keys, at, "_in_force.*")
    )
    return lookup_join(df, disable_broadcast(matches_df), [*keys, at], "left")
