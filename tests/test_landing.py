"""Tests for fetching feeds and landing files. Fetch functions are stubbed, so no network access is needed."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from farewind.plans.daily.jobs import daily_run
from farewind.plans.feeds import deliveries, jobs
from farewind.plans.loads.jobs import load_locations
from farewind.sources.fetch import Fetcher
from farewind.sources.offers import FareSearchParams
from farewind.warehouse import Warehouse
from tests import inputs as make
from tests.inputs import at
from tests.support import assert_rows_equal, settings


def make_stub_fetch(call_log: Path, num_flights: int, total: int | None = None):
    """Return a stub fetch function that serves ``num_flights`` departures per origin and logs calls to ``call_log``."""
    schedule_items = [
        make.schedule_item(f"ZZ{number}") for number in range(num_flights)
    ]
    bodies = {
        "offer_responses": {"data": [make.offer()]},
        "forecast_responses": {"daily": [make.daily_forecast()]},
        "fx_responses": [make.quote()],
    }

    def fetch(feed, request):
        with call_log.open("a") as log_file:
            log_file.write(f"{feed}\n")
        if feed != "schedule_pages":
            return json.dumps(bodies[feed])
        return json.dumps(
            {
                "pagination": {"total": total},
                "data": schedule_items[request["page_offset"] :][:100],
            }
        )

    return fetch


@pytest.mark.parametrize("total", [200, None])
def test_requests_are_sent_once_and_pagination_stops_at_short_page(
    spark, inputs, tmp_path, total
):
    inputs.add(
        locations=[make.location(), make.location("same point")],
        schedule_pages=[make.page([], origin="KIX")],
    )
    fetcher = Fetcher(make_stub_fetch(tmp_path / "calls", 200, total), connections=2)
    landed_df = jobs.fetch_feed_responses(spark, inputs.data_dir, fetcher=fetcher)

    expected = [
        ("schedule_pages", origin, offset, None)
        for origin in ("ICN", "KIX")
        for offset in (0, 100, 200)
    ]
    expected += [("offer_responses", origin, None, "NRT") for origin in ("ICN", "KIX")]
    expected += [
        ("forecast_responses", None, None, None),
        ("fx_responses", None, None, None),
    ]
    assert_rows_equal(
        landed_df.select("feed", "origin", "page_offset", "destination"), expected
    )
    assert len((tmp_path / "calls").read_text().split()) == len(expected)


def test_pagination_continues_past_underreported_total(spark, inputs, tmp_path):
    fetcher = Fetcher(
        make_stub_fetch(tmp_path / "calls", 450, total=150), connections=1
    )
    pages_df = jobs.fetch_feed_responses(
        spark, inputs.data_dir, fetcher=fetcher
    ).filter("feed = 'schedule_pages'")
    assert sum(len(json.loads(page.body)["data"]) for page in pages_df.collect()) == 450


def test_unbounded_pagination_fails_the_poll(spark, inputs):
    full_page = json.dumps({"pagination": {"total": 150}, "data": [{}] * 100})
    with pytest.raises(RuntimeError, match="has not ended after 3 pages"):
        jobs.fetch_feed_responses(
            spark,
            inputs.data_dir,
            fetcher=Fetcher(lambda *_: full_page),
            runaway_pages=3,
        )


def test_invalid_first_page_is_retried_and_reported_if_still_invalid(
    spark, inputs, tmp_path
):
    stub_fetch = make_stub_fetch(tmp_path / "calls", 3)
    rate_limit_marker = tmp_path / "refused"

    def fetch(feed, request):
        if request.get("origin") == "ICN" and not rate_limit_marker.exists():
            rate_limit_marker.touch()
        elif request.get("origin") != "KIX":
            return stub_fetch(feed, request)
        return json.dumps({"error": "rate limit"})

    landed_df = jobs.fetch_feed_responses(
        spark,
        *inputs.dirs,
        fetcher=Fetcher(fetch, connections=1),
        origins=["ICN", "KIX"],
    )
    request_counts_df = (
        landed_df.filter("origin IS NOT NULL").groupBy("origin", "destination").count()
    )
    assert_rows_equal(
        request_counts_df, [("ICN", None, 2), ("ICN", "NRT", 1), ("KIX", None, 3)]
    )
    assert_rows_equal(
        Warehouse(spark, *inputs.dirs).read(jobs.INCOMPLETE_RUNS), [(1, "KIX", 0, None)]
    )


def test_polls_append_separate_batches_consumed_by_daily_run(spark, inputs, tmp_path):
    inputs.add(locations=[make.location()], city_codes=[make.bridge()])
    fetcher = Fetcher(make_stub_fetch(tmp_path / "calls", 3), connections=2)
    for _ in range(2):
        jobs.fetch_feed_responses(
            spark, *inputs.dirs, fetcher=fetcher, landing_dir=inputs.data_dir
        )
    pages = (
        spark.read.parquet(f"{inputs.data_dir}/schedule_pages.parquet")
        .orderBy("response_id")
        .collect()
    )
    assert [page.batch_id for page in pages] == [1, 2]
    assert pages[0].response_id < pages[1].response_id

    row_counts = {
        row.job: row.row_count
        for row in daily_run(spark, *inputs.dirs, run_time=at(15)).collect()
    }
    assert row_counts == dict.fromkeys(row_counts, 1) | {
        "ingest_flights": 3,
        "route_map": 3,
    }


def test_search_params_are_passed_to_fetch_function(spark, inputs, tmp_path):
    stub_fetch = make_stub_fetch(tmp_path / "calls", 2)
    search_params = FareSearchParams(allow_stops=True, max_offers=10)
    echo_fetcher = Fetcher(
        lambda feed, request: (
            repr(request) if feed == "offer_responses" else stub_fetch(feed, request)
        ),
        connections=1,
    )
    landed_df = jobs.fetch_feed_responses(
        spark, inputs.data_dir, fetcher=echo_fetcher, terms=search_params
    )
    (offer_response,) = landed_df.filter("feed = 'offer_responses'").collect()
    assert "'non_stop': False, 'max_offers': 10" in offer_response.body


def test_network_errors_yield_null_body_after_retries_are_exhausted(spark):
    attempts = {}

    def flaky_fetch(feed, request):
        attempts[request["id"]] = attempts.get(request["id"], 0) + 1
        if attempts[request["id"]] <= request["id"]:
            raise ConnectionError
        return feed

    responses_df = Fetcher(
        flaky_fetch, attempts=3, pause_seconds=0, connections=2
    ).send("answer", spark.range(4))
    assert_rows_equal(
        responses_df.select("id", "body"),
        [(0, "answer"), (1, "answer"), (2, "answer"), (3, None)],
    )


def test_non_network_errors_fail_the_job(spark):
    with pytest.raises(PythonException, match="KeyError"):
        Fetcher(lambda feed, request: request["absent"]).send(
            "feed", spark.range(1)
        ).collect()


def test_csv_files_land_once_with_correct_line_numbers_across_partitions(
    spark, inputs, tmp_path
):
    partition_dir = tmp_path / "delivered" / "kind=locations" / "load_date=2024-01-15"
    partition_dir.mkdir(parents=True)
    lines = [
        "country,city,lat,lon",
        "",
        *(f'JP,"Town, {number}",1.5,{number}' for number in range(500)),
    ]
    (partition_dir / "b.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        landed_df = jobs.land_csv_files(
            spark, inputs.data_dir, csv_dir=str(tmp_path / "delivered")
        )
    assert_rows_equal(landed_df.select("line_no", "line"), enumerate(lines, 1))
    assert load_locations(spark, *inputs.dirs).count() == 500

    (partition_dir / "a.csv").write_text("country,city,lat,lon\nKR,Seoul,37.5,127\n")
    assert (
        jobs.land_csv_files(
            spark, inputs.data_dir, csv_dir=str(tmp_path / "delivered")
        ).count()
        == 2
    )
    assert_rows_equal(
        load_locations(spark, *inputs.dirs), [("KR", "Seoul", 37.5, 127.0)]
    )


def test_file_is_reingested_only_when_content_changes(
    spark, inputs, tmp_path, monkeypatch
):
    def land_files():
        landed_df = jobs.land_csv_files(
            spark, inputs.data_dir, csv_dir=str(tmp_path / "in")
        )
        return landed_df.select("file_id", "line_id", "line")

    csv_path = (
        tmp_path / "in" / "kind=locations" / "load_date=2024-01-15" / "new [1] 50%.csv"
    )
    csv_path.parent.mkdir(parents=True)
    csv_path.write_bytes(b'header\r\n"a\rb"\r\n')
    assert_rows_equal(land_files(), [(1, 1, "header"), (1, 2, '"a\rb"')])
    os.utime(csv_path, (1, 1))
    assert_rows_equal(land_files(), [])
    with monkeypatch.context() as patch:
        patch.setattr(deliveries, "read_csv_files", None)
        assert_rows_equal(land_files(), [])
    csv_path.write_bytes(b"header\nother")
    assert_rows_equal(land_files(), [(2, 3, "header"), (2, 4, "other")])


def test_retry_after_failed_manifest_write_does_not_duplicate_lines(
    spark, inputs, tmp_path, monkeypatch
):
    partition_dir = tmp_path / "in" / "kind=fares" / "load_date=2024-01-15"
    original_deliver = deliveries.deliver
    partition_dir.mkdir(parents=True)
    (partition_dir / "a.csv").write_text("header\nline\n")

    def fail_on_manifest_write(landing, spec, df):
        if spec is deliveries.LANDED_FILES:
            raise RuntimeError("stopped by the test")
        return original_deliver(landing, spec, df)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(deliveries, "deliver", fail_on_manifest_write)
        jobs.land_csv_files(spark, inputs.data_dir, csv_dir=str(tmp_path / "in"))
    jobs.land_csv_files(spark, inputs.data_dir, csv_dir=str(tmp_path / "in"))
    assert spark.read.parquet(f"{inputs.data_dir}/csv_lines.parquet").count() == 2
