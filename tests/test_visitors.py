"""Buyers' sources, related pages, visitors behind ids and automated clients, with made-up rows."""

import datetime as dt
import itertools
import random

import pytest

from logtally.operators.visitors import checkout_sources, crawler_clients, related_pages, visitor_identities

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
STEPS = "clientId string, event_time timestamp, partition bigint, offset bigint, referrer string, requestUri string, status int"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_checkouts_go_to_the_latest_arrival(spark):
    rows = [
        ("a", at(0), 0, 1, "https://Search.example/?q=x", "GET / HTTP/1.1", 200),
        ("a", at(90_000), 0, 2, "https://shop.example/cart", "POST /checkout HTTP/1.1", 201),  # a day later, from the shop itself
        ("a", at(90_001), 0, 3, "http://news.example#top", "POST /checkout?step=2 HTTP/1.1", 302),  # arrives and buys at once
        ("a", at(90_002), 0, 4, "-", "POST /checkout HTTP/1.1", 404),
        ("b", at(5), 1, 1, "-", "GET /checkout HTTP/1.1", 200),
        ("b", at(5), 1, 2, "https://news.example/a", "GET /checkout/ HTTP/1.1", 200),  # same time, later offset
        ("", at(7), 1, 3, "://", "GET /checkout", 399),
    ]
    found = {tuple(r) for r in checkout_sources(spark.createDataFrame(rows, STEPS)).collect()}
    assert found == {("search.example", 1, 1, 1), ("news.example", 2, 1, 1), ("", 0, 2, 2)}
    assert checkout_sources(spark.createDataFrame([], STEPS)).count() == 0


def related_by_brute_force(views, top):
    clients = {}
    for client, page in views:
        clients.setdefault(page, set()).add(client)
    found = set()
    for page in clients:
        together = {p: len(clients[page] & clients[p]) for p in clients if p != page}
        best = [(-n / len(clients[page] | clients[p]), p) for p, n in together.items() if n >= 2]
        found |= {(page, i + 1, p, together[p], -share) for i, (share, p) in enumerate(sorted(best)[:top])}
    return found


@pytest.mark.parametrize("many", [500, 12, 2])
def test_related_pages_match_brute_force(spark, many):
    rng = random.Random(many)
    views = [(f"c{c}", f"p{int(rng.paretovariate(0.7)) % 60:02}") for c in range(60) for _ in range(rng.randrange(12))]
    # Four crawlers see most pages, some of which no one else does.
    views += [(f"bot{b}", f"p{p:02}") for b, p in itertools.product(range(4), range(80)) if rng.random() < 0.8]
    found = related_pages(spark.createDataFrame(views, "clientId string, page string"), top=4, many=many)
    assert {tuple(r) for r in found.collect()} == related_by_brute_force(views, 4)


def test_ids_join_through_chains_of_lines(spark):
    chain = [(f"c{i:02}", f"u{i + d:02}") for i in range(20) for d in (0, 1)]
    rows = [*chain, chain[3], ("lonely", None), (None, "u99"), (None, None), ("x", "y")]
    found = {r["id"]: (r["visitor"], r["ids"]) for r in visitor_identities(spark.createDataFrame(rows, "clientId string, userId string")).collect()}
    assert len(found) == 45
    assert {found[f"client:{c}"] for c, _ in chain} | {found[f"user:{u}"] for _, u in chain} == {("client:c00", 41)}
    assert found["client:lonely"] == ("client:lonely", 1) and found["user:u99"] == ("user:u99", 1)
    assert found["user:y"] == ("client:x", 2)


def test_each_sign_makes_a_crawler(spark):
    rows = [("tool", at(0), "curl/8.0"), ("tool", None, "Browser/1"), ("tool", at(9), "curl/8.0")]
    rows += [("fast", at(i // 2), "Browser/1") for i in range(60)]
    rows += [("restless", at(3600 * h), "Browser/1") for h in range(23)]
    rows += [("person", at(3600 * h), "Browser/1") for h in range(1, 47, 2)] + [("undated", None, "")]
    found = crawler_clients(spark.createDataFrame(rows, "clientId string, event_time timestamp, useragent string")).collect()
    assert {r["clientId"]: (r["signs"], r["crawler"]) for r in found} == {
        "tool": ("agent", True), "fast": ("pace", True), "restless": ("no rest", True), "person": ("", False), "undated": ("", False),
    }
