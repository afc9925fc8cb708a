"""Fuzzy matching of misspelled bridge table city names to known locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    call_function,
    col,
    concat,
    explode,
    greatest,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    xxhash64,
)

from farewind.execution import materialize
from farewind.functions.text import plain_form
from farewind.operators.columns import union_with_label
from farewind.operators.keyed import first_per_key
from farewind.plans.lookups import PLACE_KEY, with_place_key


def suggest_weather_cities(city_codes: DataFrame, locations: DataFrame) -> DataFrame:
    """For each unmatched bridge city name, suggest the location in the same country with the lowest edit distance.

    Names are normalized before comparison, and ties are broken by location name.
    """
    sources = {
        "location": locations.select(*PLACE_KEY),
        "bridge": with_place_key(city_codes).select(*PLACE_KEY).dropna(),
    }
    places = (
        union_with_label("side", sources)
        .groupBy(*PLACE_KEY)
        .agg(bool_or(col("side") == "location").alias("is_known"))
    )
    normalized = materialize(places.withColumn("plain", plain_form(col("city"))))
    unmatched = normalized.filter("NOT is_known").drop("is_known")
    candidates = normalized.filter("is_known").select(
        "country",
        col("city").alias("suggested_city"),
        col("plain").alias("suggested_plain"),
    )
    close_matches = materialize(_match_within_one_edit(unmatched, candidates))
    fallback_matches = _match_at_any_distance(
        unmatched.join(close_matches, list(PLACE_KEY), "left_anti"), candidates
    )
    suggestions = unmatched.drop("plain").join(
        close_matches.unionByName(fallback_matches), list(PLACE_KEY), "left"
    )
    return suggestions.withColumnsRenamed(
        {"country": "country_code", "city": "weather_city"}
    )


def _match_within_one_edit(unmatched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match common typos with an equi-join: names one edit apart are equal after at most one deletion from each."""
    candidate_variants = candidates.withColumn(
        "variant", _explode_deletion_hashes("suggested_plain")
    )
    pairs = unmatched.withColumn("variant", _explode_deletion_hashes("plain")).join(
        candidate_variants, ["country", "variant"]
    )
    return _select_closest_match(pairs, lit(1))


def _match_at_any_distance(unmatched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the true closest match for each remaining name, using a distance upper bound to prune candidates by length.

    The bound comes from a small sample: one candidate from the same country, plus one per shared trigram.
    Each length is processed by a separate task, and the distance computation exits early once it exceeds the bound.
    """
    candidates_by_trigram = candidates.select(
        "*", _explode_trigrams("suggested_plain")
    ).groupBy("country", "fragment")
    sample_pairs = unmatched.select("*", _explode_trigrams("plain")).join(
        candidates_by_trigram.agg(F.min("suggested_plain").alias("guess")),
        ["country", "fragment"],
    )
    with_bounds = sample_pairs.groupBy(*unmatched.columns).agg(
        F.min(levenshtein("plain", "guess")).alias("bound")
    )
    length = F.length("plain")
    max_distance = col("bound")
    search_lengths = with_bounds.withColumn(
        "length",
        explode(
            sequence(greatest(length - max_distance, lit(0)), length + max_distance)
        ),
    )
    pairs = search_lengths.join(
        candidates.withColumn("length", F.length("suggested_plain")),
        ["country", "length"],
    )
    return _select_closest_match(pairs, max_distance)


def _explode_trigrams(col_name: str) -> Column:
    """Explode ``col_name`` into its distinct trigrams and shorter suffixes, including the empty string."""
    trigrams = transform(
        sequence(lit(1), F.length(col_name) + 1),
        lambda pos: substr(col_name, pos, lit(3)),
    )
    return explode(array_distinct(trigrams)).alias("fragment")


def _explode_deletion_hashes(col_name: str) -> Column:
    """Explode ``col_name`` into hashes of the original string and each of its single-character deletions."""
    text = col(col_name)
    positions = sequence(lit(1), F.length(text) + 1)
    deletion_hashes = transform(
        positions,
        lambda pos: xxhash64(concat(left(text, pos - 1), substr(text, pos + 1))),
    )
    return explode(array_distinct(deletion_hashes))


def _select_closest_match(pairs: DataFrame, max_distance: Column) -> DataFrame:
    distance = call_function(
        "levenshtein", "plain", "suggested_plain", max_distance
    ).alias("edit_distance")
    matches = pairs.select(*PLACE_KEY, "suggested_city", distance).filter(
        "edit_distance >= 0"
    )
    return first_per_key(matches, PLACE_KEY, ["edit_distance", "suggested_city"])
