"""Test streaming jobs against Python references with out-of-order input, restarts and crashes."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwork.sources.dump_files import stream_dump_files
from shelfwork.sources.feeds import stream_feed
from shelfwork.sources.tables import read_table
from shelfwork.storage.batched import AppendTable
from shelfwork.streaming.activity import ReviewSessions, TrendingProducts
from shelfwork.streaming.catalog_sync import CatalogSync, union_feeds
from shelfwork.streaming.products import NewestDumpRecords, ProductUpserts
from shelfwork.streaming.reviews import DailyRatings, MostActiveCustomers, ReviewIngest
from tests.comparison import assert_rows
from tests.golden import P1, P2, write_dump
from tests.tables import create_arrow_table, create_df


@pytest.fixture
def crash_then_catch_up(monkeypatch):
    """Crash a job after the first table append of a micro-batch, then restart it."""
    original_append = AppendTable.append

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("outage")

    def run(job, stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(AppendTable, "append", append_and_crash)
            job.catch_up(stream)
        job.catch_up(stream)

    return run


@pytest.fixture
def replay(spark, tmp_path, configure, crash_then_catch_up):
    """Replay events out of order across three files and return the job's result."""
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})

    def run(job, feed, events):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        stream = stream_feed(spark, feed, str(input_dir), files_per_batch=1)
        pq.write_table(create_arrow_table(feed, events[::3]), input_dir / "0.parquet")
        job.catch_up(stream)
        for part in (1, 2):
            pq.write_table(
                create_arrow_table(feed, events[part::3]), input_dir / f"{part}.parquet"
            )
        crash_then_catch_up(job, stream)
        return job.result()

    return run


@pytest.fixture(scope="module")
def events(spark, odd_dir):
    return read_table(spark, odd_dir, "review_feed").collect()


@pytest.fixture(scope="module")
def products(spark, odd_dir):
    return read_table(spark, odd_dir, "products")


def get_latest_events(events, key):
    sorted_events = sorted(events, key=lambda event: (event.seen_at, event.event_id))
    return list({event[key]: event for event in sorted_events}.values())


def group_by_key(events, key):
    groups = defaultdict(list)
    for event in events:
        groups[key(event)].append(event)
    return groups


def mean_rating(events):
    ratings = [event.rating for event in events if event.rating is not None]
    return fmean(ratings) if ratings else None


def test_review_ingest(replay, events, products, tmp_path):
    valid_asins = {None, *(product.asin for product in products.collect())}

    def classify(event):
        if len(event.customer_id or "") > 50:
            return "too_long"
        return "accepted" if event.asin in valid_asins else "unknown_product"

    job = ReviewIngest(products, str(tmp_path))
    expected = [
        (
            *event[:3],
            classify(event),
            event.received_at - event.seen_at > timedelta(hours=1),
        )
        for event in set(events)
    ]
    assert_rows(replay(job, "review_feed", events), expected)
    assert_rows(
        job.accepted.read(), [e for e in set(events) if classify(e) == "accepted"]
    )


def test_product_upserts(spark, odd_dir, replay, products, tmp_path):
    changes = read_table(spark, odd_dir, "product_feed").collect()
    expected = {p.asin: (p.asin, p.id, *p[2:], None) for p in products.collect()}
    expected |= {
        e.asin: (e.asin, e.id, *e[3:8]) for e in get_latest_events(changes, "asin")
    }
    del expected[None]
    job = ProductUpserts(products, str(tmp_path))
    assert_rows(replay(job, "product_feed", changes), list(expected.values()))
    assert_rows(
        job.quarantine.read(), [event for event in set(changes) if event.asin is None]
    )


def test_daily_ratings(spark, replay, events, tmp_path):
    groups = group_by_key(
        get_latest_events(events, "review_id"),
        lambda review: (review.asin, review.review_date),
    )
    expected = [
        (*key, len(group), mean_rating(group))
        for key, group in groups.items()
        if None not in key
    ]
    assert_rows(
        replay(DailyRatings(spark, str(tmp_path)), "review_feed", events), expected
    )


def test_most_active_customers(replay, events, products, tmp_path):
    group_by_asin = {
        product.asin: product.product_group for product in products.collect()
    }
    reviews = [
        review
        for review in get_latest_events(events, "review_id")
        if review.asin in group_by_asin
    ]
    expected = []
    for group, group_reviews in group_by_key(
        reviews, lambda review: group_by_asin[review.asin]
    ).items():
        counts = Counter(review.customer_id for review in group_reviews)
        ranked = sorted(counts, key=lambda c: (-counts[c], c is None, c))
        expected += [
            (group, rank, c, counts[c]) for rank, c in enumerate(ranked[:10], 1)
        ]
    job = MostActiveCustomers(products, str(tmp_path))
    assert_rows(replay(job, "review_feed", events), expected)


def make_review_event(event_id, review_id, asin, customer_id=None):
    seen_at = datetime(2025, 1, 1) + timedelta(hours=event_id)
    return (event_id, review_id, asin, None, customer_id, 5, 0, 0, seen_at, seen_at)


def test_unchanged_customer_enters_top_k_when_leader_count_drops(spark, tmp_path):
    products = create_df(spark, "products", [(1, "a", None, None, None, None)])
    job = MostActiveCustomers(products, str(tmp_path), k=1)
    first_batch = [
        make_review_event(n, n, "a", customer) for n, customer in enumerate("zzzbb")
    ]
    job.process(create_df(spark, "review_feed", first_batch), 0)
    job.process(
        create_df(spark, "review_feed", [make_review_event(9, 0, "unknown", "z")]), 1
    )
    assert_rows(job.result(), [(None, 1, "b", 2)])


def test_reviews_stay_pending_until_their_product_arrives(
    spark, tmp_path, crash_then_catch_up
):
    products = create_df(spark, "products", [(1, "old", None, "Book", 7, None)])
    stored_reviews = [
        make_review_event(0, n, asin)[1:8]
        for n, asin in enumerate(["old", "new", "new", None])
    ]
    job = CatalogSync(
        products, create_df(spark, "reviews", stored_reviews), str(tmp_path / "job")
    )
    assert_rows(job.waiting.read().select("review_id"), [(1,), (2,)])

    timestamp = datetime(2025, 1, 1)
    events = {
        "product_feed": [(1, 2, "new", None, "Toy", 3, None, timestamp, timestamp)] * 2,
        "review_feed": [
            make_review_event(*e) for e in [(5, 0, "never"), (4, 0, "new"), (6, 2, "?")]
        ],
    }
    for feed, rows in events.items():
        create_df(spark, feed, rows).write.parquet(str(tmp_path / feed))
    streams = [stream_feed(spark, feed, str(tmp_path / feed)) for feed in events]
    crash_then_catch_up(job, union_feeds(*streams))
    assert_rows(
        job.result().select("review_id", "status", "product_group"),
        [
            (0, "waiting", None),
            (1, "live", "Toy"),
            (2, "waiting", None),
            (3, "live", None),
        ],
    )


def test_trending_products(spark, replay, events, tmp_path):
    windows = defaultdict(list)
    for event, offset_hours in itertools.product(set(events), (0, 6, 12, 18)):
        if event.asin is not None and event.received_at - event.seen_at <= timedelta(
            days=1
        ):
            start = event.seen_at.replace(
                hour=event.seen_at.hour // 6 * 6, minute=0, second=0
            )
            windows[
                start.replace(microsecond=0) - timedelta(hours=offset_hours)
            ].append(event)
    expected = []
    for start, window_events in windows.items():
        by_asin = group_by_key(window_events, lambda event: event.asin)
        for rank, asin in enumerate(
            sorted(by_asin, key=lambda a: (-len(by_asin[a]), a))[:10], 1
        ):
            expected.append(
                (start, rank, asin, len(by_asin[asin]), mean_rating(by_asin[asin]))
            )
    assert_rows(
        replay(TrendingProducts(spark, str(tmp_path)), "review_feed", events), expected
    )


def test_review_sessions(spark, replay, events, tmp_path):
    identified_events = [
        event
        for event in set(events)
        if event.customer_id not in (None, "CANONYMOUS000")
    ]
    sessions, previous = [], None
    for event in sorted(
        identified_events, key=lambda event: (event.customer_id, event.seen_at)
    ):
        same_customer = (
            previous is not None and previous.customer_id == event.customer_id
        )
        if not same_customer or event.seen_at - previous.seen_at > timedelta(
            minutes=30
        ):
            sessions.append([])
        sessions[-1].append(previous := event)
    expected = [
        (
            s[0].customer_id,
            s[0].seen_at,
            s[-1].seen_at,
            len(s),
            len({e.asin for e in s} - {None}),
        )
        for s in sessions
    ]
    assert_rows(
        replay(ReviewSessions(spark, str(tmp_path)), "review_feed", events), expected
    )


def test_latest_dump_records(spark, tmp_path, crash_then_catch_up):
    input_dir = tmp_path / "inbox"
    job = NewestDumpRecords(spark, str(tmp_path))
    write_dump(
        input_dir / "2.gz",
        f"\n\nId: 7\nASIN: {P1}\ndiscontinued product\nId: x\nASIN: {P2}",
    )
    job.catch_up(stream_dump_files(spark, str(input_dir)))
    write_dump(input_dir / "1.gz")
    crash_then_catch_up(job, stream_dump_files(spark, str(input_dir)))
    assert job.result().count() == 6
    assert_rows(
        job.result().filter(f"asin IN ('{P1}', '{P2}')"),
        [
            (P1, 7, None, None, None, None, "2", 0, 2),
            (P2, 2, "Id: A Field Guide", "Book", 20, 1, "1", 1, 1),
        ],
    )
    assert_rows(job.quarantine.read(), [("2", 2, "bad_id", P2)])
