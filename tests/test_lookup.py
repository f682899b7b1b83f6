"""The prefix lookup file: valid lines, rejects, duplicates, last line wins."""

from logtally.sources.lookup import load_ip_lookup, lookup_duplicate_prefixes, lookup_rejects

# Made-up lookup lines with the kinds of damage a hand-edited file collects.
LINES = [
    (1, "prefix country"),
    (2, "10.1 US"),
    (3, "10.2 FR  "),
    (4, "10.3 IN "),
    (5, ""),
    (6, "10.4 United States"),
    (7, "10.5  US"),
    (8, "10.6\tDE"),
    (9, "10.1 FR"),
    (10, "010.7 us"),
    (11, "10.7 GB # comment"),
    (12, "   "),
    (13, "10.1 FR"),
    (14, " 10.8 ES"),
]


def test_lookup_rules(spark):
    lines = spark.createDataFrame(LINES, "line_no bigint, line string")
    lookup = {r["prefix"]: r["country"] for r in load_ip_lookup(lines).collect()}
    assert lookup == {"prefix": "country", "10.1": "FR", "10.2": "FR", "10.3": "IN", "010.7": "us"}
    rejects = {r["line_no"]: r["tokens"] for r in lookup_rejects(lines).collect()}
    assert rejects == {5: 1, 6: 3, 7: 3, 8: 1, 11: 4, 12: 1, 14: 3}
    dups = [r.asDict() for r in lookup_duplicate_prefixes(lines).collect()]
    assert dups == [
        {"prefix": "10.1", "lines": 3, "countries": 2, "winner": "FR", "first_line": 2, "last_line": 13}
    ]
