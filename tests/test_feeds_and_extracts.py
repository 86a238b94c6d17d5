"""Settlement, medals, arrival delays and balanced extracts: against DuckDB statements and on made-up rows."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from eltkit.plans import cards, expected_sql, feeds
from eltkit.session import read_table
from tests.helpers import assert_same, rows


@pytest.mark.parametrize("query, sql", [
    (cards.merchant_settlement_query, "card_merchant_settlement"),
    (feeds.arrival_delay_query, "feed_arrival_delay")])
def test_queries_match_their_statements(spark, sf001, odd, query, sql):
    for root in (sf001, odd):
        assert_same(query(spark, root), expected_sql(sql), root)


def test_settlement_is_exact_to_the_cent(spark):
    def card(amount, kind="purchase", approved="true", currency='"EUR"'):
        return (f'{{"merchant": {{"id": 7}}, "transaction": {{"amount": {amount}, "type": "{kind}", "approved": {approved}, '
                f'"currency": {currency}, "timestamp": "2024-03-09T23:59:59.999999Z"}}}}',)
    made = [card("90071992547409931.01"), card("0.005"), card('"1.5e1"'), card("null"), card('"12d"'), card("-0.005", "Refund"), card("3", "FEE"),
            card("5", approved="false"), card("5", "FEE", "false"), card("1", approved='"true"'), card("1", "FEE", currency="null")]
    found = [tuple(r) for r in cards.merchant_settlement(spark.createDataFrame(made, "record string")).collect()]
    assert found == [("7", dt.date(2024, 3, 9), "EUR", 5, 1, 2, Decimal("90071992547409946.02"), Decimal("-0.01"), Decimal("90071992547409946.03"))]


def test_delays_round_down_and_empty_feeds_have_a_row(spark):
    at = dt.datetime(2024, 3, 9, 12)
    seconds = [-0.5, 0.999999] + [1.0] * 996 + [50.0, 70.5]
    made = [(at, at + dt.timedelta(seconds=s)) for s in seconds] + [(None, at)]
    feed = spark.createDataFrame(made, "event timestamp_ntz, arrived timestamp_ntz")
    found = {r.feed: tuple(r)[1:] for r in feeds.arrival_delays({"a": feed, "b": feed.limit(0), "c": feed.where("event is null")}).collect()}
    assert found == {"a": (1000, 1, 1, 1, 50, 70), "b": (0, 0, None, None, None, None), "c": (0, 1, None, None, None, None)}


def test_preview_takes_some_documents_of_each_feed(spark, odd):
    shown = feeds.landing_preview_query(spark, odd)
    landed = sum((Counter((name, r[0], r[1]) for r in read_table(spark, odd, name).select(*columns).collect())
                  for name, columns in feeds.JSON_FEEDS.items()), Counter())
    sizes = Counter(x[0] for x in landed.elements())
    assert Counter(r.feed for r in shown.collect()) == {name: min(n, 10) for name, n in sizes.items()}
    assert not rows(shown) - landed
