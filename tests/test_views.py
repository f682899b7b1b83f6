"""Record views: column names, null user, and request lines split into three tokens."""

from logtally.operators.views import access_log, combined_log

EVENT = "partition bigint, offset bigint, ipv4 string, clientId string, timestamp string, requestUri string, " \
        "status int, contentSize bigint, referrer string, useragent string"


def test_views_split_request_lines(spark):
    # Made-up events with odd request lines.
    rows = [
        (0, 1, "10.1.2.3", "c-1", "t", "GET /a HTTP/1.1", 200, 5, "-", "ua"),
        (0, 2, "10.1.2.3", "c-1", "t", "", 400, 0, "", ""),
        (0, 3, "10.1.2.3", "c-1", "t", "get  /a HTTP/1.1 extra", 200, 5, "-", "ua"),
        (0, 4, "10.1.2.3", "c-1", "t", "-", 408, 0, "-", "-"),
    ]
    events = spark.createDataFrame(rows, EVENT)
    combined = combined_log(events)
    assert combined.columns == ["partition", "offset", "ipAddress", "userId", "clientId", "dateTime", "requestURI",
                                "responseCode", "contentSize", "referrer", "useragent"]
    assert combined.where("userId IS NOT NULL").count() == 0
    split = {r["offset"]: (r["method"], r["requestURI"], r["protocol"]) for r in access_log(combined).collect()}
    assert split == {
        1: ("GET", "/a", "HTTP/1.1"),
        2: ("", None, None),
        3: ("get", "", "/a"),
        4: ("-", None, None),
    }
