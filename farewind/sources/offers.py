"""Build requests for the fare feed and parse its responses.

Requests cover the destinations in the schedule. Each response holds the offers for one route and date.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, min_by, struct, to_date

from farewind.functions.numbers import parse_plain_decimal
from farewind.functions.payloads import get_nested_first
from farewind.functions.times import iso_prefix
from farewind.operators.constraints import first_violated_rule
from farewind.operators.filters import filter_service_days
from farewind.operators.joins import lookup_join
from farewind.schemas import FARES, MONEY_TYPE
from farewind.sources.responses import (
    decode,
    explode_items,
    build_provenance,
    find_unreadable_responses,
)
from farewind.sources.schedule import RUN_KEY, filter_valid_flights, scan_flight_pages

REQUEST_KEY = (*RUN_KEY, "destination", "departure_date")

_OFFER = """struct<
    itineraries: array<struct<segments: array<struct<
        carrierCode: string, number: string, departure: struct<at: string>>>>>,
    price: struct<total: string>,
    travelerPricings: array<struct<
        price: struct<total: string>, fareDetailsBySegment: array<struct<cabin: string>>>>>"""


@dataclass(frozen=True)
class FareSearchParams:
    """Search parameters for a fare request. Defaults to all non-stop offers for one adult, priced in KRW."""

    currency_code: str = "KRW"
    adults: int = 1
    allow_stops: bool = False
    max_offers: int | None = None

    def columns(self) -> list[Column]:
        """Return the parameters as literal request columns, omitting ``max_offers`` when it is unset."""
        params = {
            "currency_code": self.currency_code,
            "adults": self.adults,
            "non_stop": not self.allow_stops,
        }
        if self.max_offers is not None:
            params["max_offers"] = self.max_offers
        return [lit(value).alias(name) for name, value in params.items()]


USUAL_TERMS = FareSearchParams()


def decode_offers(responses: DataFrame) -> DataFrame:
    """Decode landed offer responses."""
    return decode(responses, "data", _OFFER)


def get_distinct_destinations(flights: DataFrame) -> DataFrame:
    """Return the distinct destinations per run and departure date, with their first feed position as ``first_listed``."""
    return flights.groupBy(
        *RUN_KEY,
        col("arrival_city").alias("destination"),
        to_date("departure_sched_time").alias("departure_date"),
    ).agg(F.min(struct("page_offset", "item_position")).alias("first_listed"))


def filter_to_first_flight_date(destinations: DataFrame) -> DataFrame:
    """Keep the destinations served on the date of each run's first listed flight, which may not be its earliest."""
    first_flight_date = min_by("departure_date", "first_listed").over(
        Window.partitionBy(*RUN_KEY)
    )
    return (
        destinations.withColumn("first_day", first_flight_date)
        .filter("departure_date = first_day")
        .drop("first_day")
    )


def plan_fare_requests(
    pages: DataFrame, day: date | None = None, terms: FareSearchParams = USUAL_TERMS
) -> DataFrame:
    """Build one fare request per run and destination served on ``day``, from decoded schedule pages.

    ``terms`` supplies the search parameters. If ``day`` is omitted, each run uses the date of its first listed flight.
    """
    flights = filter_valid_flights(scan_flight_pages(pages))
    destinations = get_distinct_destinations(
        filter_service_days(flights, "departure_sched_time", [day] if day else None)
    )
    served_destinations = filter_to_first_flight_date(destinations).filter(
        col("destination").isNotNull()
    )
    return served_destinations.select(*REQUEST_KEY, *terms.columns())


def lookup_offers(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the responses that match ``requests`` on the request key, including repeated responses to a request."""
    return lookup_join(responses, requests.select(*REQUEST_KEY), REQUEST_KEY)


def flight_number(segment: Column) -> Column:
    """Concatenate a segment's carrier code and number, returning null if either is missing."""
    return concat(segment["carrierCode"], segment["number"])


def flatten_offers(
    decoded: DataFrame, party_total: bool = False, **extra_columns: Column
) -> DataFrame:
    """Return one row per offer, using its first segment and first traveler. Invalid offers get a ``reject_reason``.

    ``price`` is the first traveler's fare. With ``party_total`` it equals ``offer_total``, the total for all travelers.
    ``extra_columns`` are additional expressions over ``item``, the offer struct.
    """
    offer = col("item")
    segment = get_nested_first(offer, "itineraries", "segments")
    traveler = get_nested_first(offer, "travelerPricings")
    offers = explode_items(decoded, "offer_position").select(
        "response_id",
        "offer_position",
        "fetched_at",
        *REQUEST_KEY,
        flight_number(segment).alias("flight_iata"),
        iso_prefix(segment["departure"]["at"]).alias("departure_sched_time"),
        parse_plain_decimal(
            (offer if party_total else traveler)["price"]["total"], MONEY_TYPE
        ).alias("price"),
        parse_plain_decimal(offer["price"]["total"], MONEY_TYPE).alias("offer_total"),
        get_nested_first(traveler, "fareDetailsBySegment")["cabin"].alias("cabin"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    violations = {
        "no_flight": col("flight_iata").isNull(),
        "bad_time": col("departure_sched_time").isNull(),
        "bad_price": col("price").isNull(),
    }
    return offers.withColumn("reject_reason", first_violated_rule(violations))


def filter_valid_offers(flattened: DataFrame) -> DataFrame:
    """Keep the flattened offers that have a flight number, a valid departure time and a price."""
    return flattened.filter(col("reject_reason").isNull()).drop("reject_reason")


def fare_rows(flattened: DataFrame, *extra_columns: str) -> DataFrame:
    """Project valid offers to the fare table schema, with provenance and any ``extra_columns``."""
    fares = filter_valid_offers(flattened).withColumn(
        "created_date", col("departure_date").cast("string")
    )
    return fares.select(
        *FARES.columns, build_provenance("offer_position"), *extra_columns
    )


def refused_offers(decoded: DataFrame, flattened: DataFrame) -> DataFrame:
    """Return malformed offers and unreadable responses with their ``reason``. The latter have a null ``offer_position``."""
    malformed = flattened.withColumnRenamed("reject_reason", "reason").filter(
        "reason IS NOT NULL"
    )
    return malformed.unionByName(
        find_unreadable_responses(decoded), allowMissingColumns=True
    )
