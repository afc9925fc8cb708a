"""Track which responses each load has processed, so that loads are incremental and scale with the new data."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farewind.execution import materialized, run_concurrently
from farewind.schemas import RESPONSE_ORDER, TIMESTAMP, TableSpec
from farewind.warehouse import Warehouse


@dataclass(frozen=True)
class FeedSubscription:
    """A load's subscription to a feed.

    Progress is tracked per ``terms`` value (load settings such as the time zone), so a new value reprocesses all
    responses.
    """

    load: str
    feed: TableSpec
    terms: str = ""

    @property
    def ledger(self) -> TableSpec:
        """The spec of the state table that records processed responses."""
        columns = {"fetched_at": TIMESTAMP, "response_id": "bigint", "terms": "string"}
        return TableSpec("state", f"{self.feed.name}_taken_by_{self.load}", columns)


@contextmanager
def due_responses(
    warehouse: Warehouse, unit: Sequence[str], *intakes: FeedSubscription
) -> Iterator[dict[str, DataFrame]]:
    """Yield, by feed name, all responses of each unit that has an unprocessed response in any subscription.

    ``unit`` names the key columns of a unit of work, such as a run or batch. Selection does not depend on dates or
    arrival order. Responses are marked as processed only if the ``with`` block succeeds, so a failed load retries them.
    """
    responses_by_feed = {
        subscription.feed.name: warehouse.read(subscription.feed)
        for subscription in intakes
    }
    ledgers = [warehouse.table(subscription.ledger) for subscription in intakes]
    unprocessed = [
        responses_by_feed[subscription.feed.name]
        .join(
            ledger.read().filter(col("terms") == subscription.terms),
            list(RESPONSE_ORDER),
            "left_anti",
        )
        .withColumn("terms", lit(subscription.terms))
        for subscription, ledger in zip(intakes, ledgers)
    ]
    with ExitStack() as stack:
        if all(ledger.exists() for ledger in ledgers):
            affected_keys = reduce(
                DataFrame.union, (responses.select(*unit) for responses in unprocessed)
            )
            units = stack.enter_context(materialized(affected_keys.distinct()))
            responses_by_feed = {
                name: filter_responses_by_units(responses, units)
                for name, responses in responses_by_feed.items()
            }
        yield responses_by_feed
    run_concurrently(
        warehouse.spark,
        *(
            partial(ledger.append, responses)
            for ledger, responses in zip(ledgers, unprocessed)
        ),
    )


def filter_responses_by_units(responses: DataFrame, units: DataFrame) -> DataFrame:
    """Return the responses that belong to ``units``.

    The minimum matching ``response_id`` is collected and pushed down as a filter, so the scan skips older bodies.
    """
    matched = responses.join(units, units.columns, "left_semi").select(
        *responses.columns
    )
    return matched.filter(
        col("response_id") >= lit(matched.agg(F.min("response_id")).first()[0])
    )
