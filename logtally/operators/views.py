"""Record views of access-log events under the combined and access-log names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.request import request_token


def _null_text():
    return F.lit(None).cast("string")


def combined_log(events: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """Events under the combined-log record's names; events carry no user, so userId is null."""
    return events.select(
        *keys,
        F.col("ipv4").alias("ipAddress"),
        _null_text().alias("userId"),
        "clientId",
        F.col("timestamp").alias("dateTime"),
        F.col("requestUri").alias("requestURI"),
        F.col("status").alias("responseCode"),
        "contentSize",
        "referrer",
        "useragent",
    )


def split_request(request_col: str = "requestURI"):
    """Method, URI and protocol: request tokens one to three, null where missing."""
    req = F.col(request_col)
    return [
        request_token(req, 0).alias("method"),
        request_token(req, 1).alias("requestURI"),
        request_token(req, 2).alias("protocol"),
    ]


def access_log(combined: DataFrame, keys=("partition", "offset")) -> DataFrame:
    """Combined-log records as access-log records with the request line split."""
    return combined.select(
        *keys,
        "ipAddress",
        "clientId",
        "userId",
        "dateTime",
        *split_request("requestURI"),
        "responseCode",
        "contentSize",
    )
