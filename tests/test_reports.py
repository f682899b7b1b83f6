"""Report operators on small made-up inputs."""

from logtally.operators.reports import approx_distinct, count_by, top_ranked


def test_top_ranked_breaks_ties_by_code_point(spark):
    # Made-up page counts with ties and non-ASCII names.
    counts = spark.createDataFrame(
        [("é", 5), ("z", 5), ("Z", 5), ("a", 7), ("b", 1), ("", 5)], "page string, count bigint"
    )
    got = [tuple(r) for r in top_ranked(counts, "page", n=4).collect()]
    assert got == [(1, "a", 7), (2, "", 5), (3, "Z", 5), (4, "z", 5)]


def test_top_ranked_returns_all_when_fewer(spark):
    counts = spark.createDataFrame([("x", 2), ("y", 3)], "page string, count bigint")
    assert [tuple(r) for r in top_ranked(counts, "page", n=20).collect()] == [(1, "y", 3), (2, "x", 2)]


def test_distinct_estimate_counts_the_empty_client(spark):
    # Made-up clients: the empty id is a value of its own.
    rows = [("US", ""), ("US", "c-1"), ("US", "c-1"), ("FR", "")]
    df = spark.createDataFrame(rows, "country string, clientId string")
    got = {r[0]: r[1] for r in approx_distinct(df, "country", "clientId").collect()}
    assert got == {"US": 2, "FR": 1}
    assert {tuple(r) for r in count_by(df, "country").collect()} == {("US", 3), ("FR", 1)}
