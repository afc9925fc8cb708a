"""Parse the exchange rate feed. Each response holds all quotes from one poll, labelled in Korean."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exists,
    explode,
    lit,
    struct,
    transform,
    when,
)

from farewind.functions.numbers import parse_plain_decimal, strip_thousands
from farewind.functions.text import split_token
from farewind.functions.times import service_date
from farewind.operators.columns import apply_defaults
from farewind.operators.constraints import first_violated_rule
from farewind.schemas import RATES
from farewind.sources.responses import (
    decode,
    explode_items,
    is_unreadable,
    build_provenance,
)

# Maps quote labels that do not match a country name in the bridge table to the countries they represent:
# an abbreviation, the yuan, two variant spellings and the euro.
COUNTRY_ALIASES = {
    "사우디": ["사우디아라비아"],
    "위안화": ["중국"],
    "덴마아크": ["덴마크"],
    "말레이지아": ["말레이시아"],
    "유로": [
        "네덜란드",
        "스페인",
        "독일",
        "아일랜드",
        "포르투갈",
        "이탈리아",
        "프랑스",
        "오스트리아",
        "룩셈부르크",
    ],
}


def decode_quotes(responses: DataFrame) -> DataFrame:
    """Decode landed exchange rate responses, parsing each quote into a label, currency unit and numeric rate."""
    decoded = decode(responses, None, "struct<cur_nm: string, deal_bas_r: string>")
    return decoded.withColumn("items", transform("items", _parse_quote))


def clean_fx_quotes(decoded: DataFrame) -> DataFrame:
    """Return one row per quote, dated by the service day of its poll, without applying aliases or dropping invalid quotes."""
    return explode_items(decoded, "quote_position").select(
        "response_id",
        "quote_position",
        "fetched_at",
        service_date(col("fetched_at")).alias("exchange_date"),
        "item.*",
    )


def expand_aliases(
    quotes: DataFrame, aliases: Mapping[str, Sequence[str]] = COUNTRY_ALIASES
) -> DataFrame:
    """Add ``country`` from the quote's label, exploding aliased labels into one row per mapped country."""
    label = col("label")
    alias_cases = (
        when(label == alias, lit(list(countries)))
        for alias, countries in aliases.items()
    )
    return quotes.withColumn("country", explode(coalesce(*alias_cases, array(label))))


def build_rate_rows(
    decoded: DataFrame, aliases: Mapping[str, Sequence[str]] = COUNTRY_ALIASES
) -> DataFrame:
    """Project the quotes from fully valid responses to the rate table schema, with provenance."""
    quotes = expand_aliases(
        clean_fx_quotes(decoded.filter(_rejection_reason().isNull())), aliases
    )
    with_defaults = apply_defaults(quotes, {"created_date": col("fetched_at")})
    return with_defaults.select(*RATES.columns, build_provenance("quote_position"))


def refused_quotes(decoded: DataFrame) -> DataFrame:
    """Return the responses that :func:`build_rate_rows` rejects, with their ``reason``."""
    return decoded.select(
        "response_id", "fetched_at", _rejection_reason().alias("reason")
    ).filter("reason IS NOT NULL")


def _parse_quote(quote: Column) -> Column:
    label = split_token(quote["cur_nm"], 0)
    return struct(
        label.alias("label"),
        coalesce(split_token(quote["cur_nm"], 1), label).alias("currency_unit"),
        parse_plain_decimal(strip_thousands(quote["deal_bas_r"]), "double").alias(
            "exchange_rate"
        ),
    )


def _rejection_reason() -> Column:
    return first_violated_rule(
        {
            "unreadable": is_unreadable(),
            "no_label": exists("items", lambda quote: quote["label"].isNull()),
            "bad_rate": exists("items", lambda quote: quote["exchange_rate"].isNull()),
        }
    )
