"""A small made-up topic written as Parquet files with message-queue columns."""

import datetime as dt
import random

from logtally.sources.avro_binary import encode_datum, parse_record_schema

EVENT_SCHEMA = (
    '{"type": "record", "name": "Event", "fields": ['
    '{"name": "ipv4", "type": "string"}, {"name": "clientId", "type": "string"},'
    '{"name": "timestamp", "type": "string"}, {"name": "requestUri", "type": "string"},'
    '{"name": "status", "type": "int"}, {"name": "contentSize", "type": "long"},'
    '{"name": "referrer", "type": "string"}, {"name": "useragent", "type": "string"}]}'
)
FIELDS = parse_record_schema(EVENT_SCHEMA)
MESSAGE_SCHEMA = "key binary, value binary, topic string, partition bigint, offset bigint, timestamp timestamp, timestampType int"
LOOKUP = [("10.1", "US"), ("10.2", "us"), ("10.3", "FR")]


def make_messages(n=300, seed=5, partitions=3):
    """Made-up messages: mostly good events plus odd ones (retries, damage, bad fields)."""
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    pages = [f"sku-{i}" for i in range(12)]
    rows = []
    next_offset = [0] * partitions
    for i in range(n):
        p = rng.randrange(partitions)
        t = base + dt.timedelta(seconds=i)
        page = pages[min(int(rng.paretovariate(1.2)) - 1, len(pages) - 1)]
        request = rng.choice([f"GET /shop/toys/{page} HTTP/1.1", f"GET /shop/Toys/{page.upper()}/reviews HTTP/1.1",
                              "", "GET / HTTP/1.1", "GET  /a/b/c HTTP/1.1"])
        ipv4 = rng.choice(["10.1.0.1", "10.2.3.4", "10.3.3.3", "10.9.9.9", "", "10.", "::1", "010.1.2.3"])
        when = t - dt.timedelta(seconds=rng.choice([0, 1, 40, 4000, 90000]))
        stamp = rng.choice([when.strftime("%d/%b/%Y:%H:%M:%S +0000"), when.isoformat(), ""])
        record = {
            "ipv4": ipv4, "clientId": f"c-{rng.randrange(20):012x}", "timestamp": stamp, "requestUri": request,
            "status": rng.choice([200, 200, 200, 404, 500, 304]), "contentSize": rng.randrange(0, 5000),
            "referrer": rng.choice(["-", "", "https://a.example/", "https://a.example/?q=men's", "HTTPS://A.EXAMPLE/"]),
            "useragent": "agent/1",
        }
        value = encode_datum(FIELDS, record)
        kind = rng.random()
        if kind < 0.03:
            value = value[:-1]
        elif kind < 0.05:
            value = None
        elif kind < 0.06:
            value = b""
        rows.append((None, value, "access_logs", p, next_offset[p], t, 0))
        next_offset[p] += 1
        if kind > 0.97:  # a producer retry of the same payload a little later
            rows.append((None, value, "access_logs", p, next_offset[p], t + dt.timedelta(seconds=2), 0))
            next_offset[p] += 1
    return rows


def write_files(spark, rows, folder, pieces=3):
    """Write ``rows`` as ``pieces`` Parquet files, one after another, into ``folder``."""
    size = (len(rows) + pieces - 1) // pieces
    for k in range(pieces):
        part = rows[k * size:(k + 1) * size]
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder
