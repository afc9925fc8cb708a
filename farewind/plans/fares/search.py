"""Fare search over landed offer responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_size, col, row_number

from farewind.functions.payloads import get_nested_first
from farewind.operators.keyed import latest_per_key
from farewind.schemas import FLIGHT_KEY, RESPONSE_ORDER
from farewind.sources.offers import decode_offers, flatten_offers, filter_valid_offers
from farewind.sources.responses import is_unreadable

SEARCH_KEY = ("origin", "destination", "departure_date")


def fare_search(
    responses: DataFrame, non_stop: bool, max_offers: int | None
) -> DataFrame:
    """Return the matching offers from the latest parseable response to each search, ranked by total price."""
    decoded = decode_offers(responses.filter("destination IS NOT NULL"))
    latest_responses = latest_per_key(
        decoded, SEARCH_KEY, [~is_unreadable(), *RESPONSE_ORDER]
    )
    stops = array_size(get_nested_first(col("item"), "itineraries")["segments"]) - 1
    offers = filter_valid_offers(
        flatten_offers(latest_responses, party_total=True, stops=stops)
    )
    if non_stop:
        offers = offers.filter("stops = 0")
    rank = row_number().over(
        Window.partitionBy("response_id").orderBy("offer_total", "offer_position")
    )
    ranked = offers.select(
        *SEARCH_KEY,
        rank.alias("price_rank"),
        "response_id",
        "offer_position",
        *FLIGHT_KEY,
        "stops",
        "cabin",
        "offer_total"
    )
    return (
        ranked if max_offers is None else ranked.filter(col("price_rank") <= max_offers)
    )
