"""Parsing web-server log lines: valid forms, escapes, rejects and the line store."""

from logtally.sources.access_lines import as_events, distinct_lines, parse_lines, rejected_lines
from logtally.streaming.stores import LineStore

# Made-up server log lines, valid and damaged.
LINES = [
    ("edge-001/access.log.2026-03-02", 1,
     '10.1.2.3 c-00000000000a u12 [02/Mar/2026:13:45:07 -0500] "GET /shop/toys/sku-1 HTTP/1.1" 200 512 '
     '"https://ref.example/?q=men\'s" "Mozilla/5.0"'),
    ("edge-001/access.log.2026-03-02", 2,
     '10.1.2.3 - - [02/Mar/2026:13:45:08 -0500] "GET /a \\"quoted\\" HTTP/1.1" 304 -'),
    ("edge-001/access.log.2026-03-02", 3, '- - - [02/Mar/2026:13:45:09 -0500] "-" 408 0 "-" "-"'),
    ("edge-001/access.log.2026-03-02", 4, ''),
    ("edge-001/access.log.2026-03-02", 5, '10.1.2.3 - - [02/Mar/2026:13:45:09 -0500] "GET / HTT'),
    ("edge-001/access.log.2026-03-02", 6,
     '10.1.2.3 - - [02/Mar/2026:13:45:09 -0500] "\\x16\\x03\\x01" 400 226 "-" "-"'),
    ("edge-001/access.log.2026-03-02", 7, '10.1.2.3  - - [x] "GET / HTTP/1.1" 200 1'),
    ("edge-001/access.log.2026-03-02", 8, '10.1.2.3 - - [x] "GET / HTTP/1.1" 2000 1'),
    ("edge-001/access.log.2026-03-02", 9, '10.1.2.3 - - [x] "GET / HTTP/1.1" 200 1 "only-referrer"'),
    ("edge-001/access.log.2026-03-02", 1,
     '10.1.2.3 c-00000000000a u12 [02/Mar/2026:13:45:07 -0500] "GET /shop/toys/sku-1 HTTP/1.1" 200 512 '
     '"https://ref.example/?q=men\'s" "Mozilla/5.0"'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no bigint, line string")


def test_parse_and_reject_cover_each_line_once(spark):
    lines = distinct_lines(_lines(spark))
    parsed = {r["line_no"]: r.asDict() for r in parse_lines(lines).collect()}
    rejected = {r["line_no"] for r in rejected_lines(lines).collect()}
    assert set(parsed) == {1, 2, 3, 6}
    assert rejected == {4, 5, 7, 8, 9}
    assert parsed[1]["clientId"] == "c-00000000000a" and parsed[1]["userId"] == "u12"
    assert parsed[1]["referrer"] == "https://ref.example/?q=men's" and parsed[1]["contentSize"] == 512
    assert parsed[2]["requestURI"] == 'GET /a "quoted" HTTP/1.1'
    assert parsed[2]["referrer"] is None and parsed[2]["useragent"] is None and parsed[2]["contentSize"] == 0
    assert parsed[3]["clientId"] is None and parsed[3]["requestURI"] == "-" and parsed[3]["responseCode"] == 408
    assert parsed[6]["requestURI"] == "\\x16\\x03\\x01"


def test_dash_address_counts_as_empty(spark):
    events = as_events(parse_lines(distinct_lines(_lines(spark))))
    by_line = {r["line_no"]: r["ipv4"] for r in events.collect()}
    assert by_line[3] == ""


def test_line_store_keeps_each_line_once(spark, scratch_dir):
    store = LineStore(spark, f"{scratch_dir}/lines")
    store.append_new(_lines(spark))
    store.append_new(_lines(spark))
    stored = store.read()
    assert stored.count() == 9
    assert stored.select("file", "line_no").distinct().count() == 9


def test_line_store_reads_only_delivered_days(spark, scratch_dir):
    store = LineStore(spark, f"{scratch_dir}/lines")
    # Made-up lines from two days and from a file without a date in its name.
    first = spark.createDataFrame(
        [("edge-001/access.log.2026-03-02", 1, "a"), ("edge-001/access.log.2026-03-03", 1, "b"), ("edge-001/x", 1, "c")],
        "file string, line_no bigint, line string",
    )
    store.append_new(first)
    again = spark.createDataFrame(
        [("edge-001/access.log.2026-03-03", 1, "b"), ("edge-001/access.log.2026-03-03", 2, "d"), ("edge-001/x", 1, "c")],
        "file string, line_no bigint, line string",
    )
    store.append_new(again)
    rows = sorted((r["file"], r["line_no"], r["day"]) for r in store.read().collect())
    assert rows == [
        ("edge-001/access.log.2026-03-02", 1, "2026-03-02"),
        ("edge-001/access.log.2026-03-03", 1, "2026-03-03"),
        ("edge-001/access.log.2026-03-03", 2, "2026-03-03"),
        ("edge-001/x", 1, "undated"),
    ]


def test_line_store_takes_undated_files_after_dated_ones(spark, scratch_dir):
    store = LineStore(spark, f"{scratch_dir}/lines")
    schema = "file string, line_no bigint, line string"
    dated = spark.createDataFrame([("edge-001/access.log.2026-03-02", 1, "a")], schema)  # made-up lines
    undated = spark.createDataFrame([("edge-001/x", 1, "b")], schema)
    for delivery in (dated, undated, undated, dated):
        store.append_new(delivery)
    assert sorted(r["line"] for r in store.read().collect()) == ["a", "b"]
