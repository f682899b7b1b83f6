"""Who visits the shop: people behind devices, sources of buyers, related pages and automated clients.

One client may hold a large share of all events, so no step here puts a
client's events in order as a whole or pairs up all pages that it viewed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtally.functions.request import request_token
from logtally.operators.activity import interval_of
from logtally.operators.components import connected_components
from logtally.operators.joins import bounded_broadcast
from logtally.session import stored_copy

OWN_SITE = "shop.example"
CHECKOUT_PATH = "/checkout"
RELATED_PAGES = 10
#: A client with more pages than this is compared by page, not page pair by page pair.
MANY_PAGES = 500
#: User agents that name themselves as programs.
PROGRAM_AGENT = r"(?i)bot\b|crawler|spider|scraper|^curl/|^wget/|^python|\+https?://"
BUSY_MINUTE_EVENTS = 60
BUSY_DAY_HOURS = 23


def site_of(url: Column) -> Column:
    """The site of a URL in lower case (A-Z only): what follows its first '://'; '' without one."""
    return F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)


def checkout_sources(events: DataFrame, own_site: str = OWN_SITE, checkout_path: str = CHECKOUT_PATH) -> DataFrame:
    """Arrivals, credited checkouts and buying clients per outside site.

    ``events`` holds clientId, event_time, partition, offset, referrer,
    requestUri and status.  A checkout is credited to the site of the client's
    latest arrival, the checkout itself included, or to '' if there is none.
    Arrivals are put in order within an hour; of each hour only the last one
    is carried on.
    """
    site = site_of(F.col("referrer"))
    path = F.substring_index(request_token(F.col("requestUri"), 1), "?", 1)
    steps = events.select(
        "clientId", interval_of(F.col("event_time"), 3600).alias("hour"), F.struct("event_time", "partition", "offset").alias("at"),
        F.when(~site.isin("", own_site), site).alias("arrival"),
        F.coalesce(F.col("status").between(200, 399) & (path == checkout_path), F.lit(False)).alias("checkout"),
    )
    steps = stored_copy(steps.where(F.col("checkout") | F.col("arrival").isNotNull()), "checkout-steps")

    hours = steps.groupBy("clientId", "hour").agg(F.max_by("arrival", F.when(F.col("arrival").isNotNull(), F.col("at"))).alias("last"))
    earlier = Window.partitionBy("clientId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("clientId", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy("clientId", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = steps.withColumn("same_hour", F.last("arrival", ignorenulls=True).over(so_far))
    bought = placed.where("checkout").join(hours, ["clientId", "hour"])

    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    arrived = steps.where(F.col("arrival").isNotNull()).select("clientId", F.col("arrival").alias("site"), one.alias("arrivals"), none.alias("checkouts"))
    credited = bought.select("clientId", F.coalesce("same_hour", "before", F.lit("")).alias("site"), none.alias("arrivals"), one.alias("checkouts"))
    clients = arrived.unionByName(credited).groupBy("site", "clientId").agg(F.sum("arrivals").alias("arrivals"), F.sum("checkouts").alias("checkouts"))
    return clients.groupBy("site").agg(
        F.sum("arrivals").alias("arrivals"), F.sum("checkouts").alias("checkouts"), F.count_if(F.col("checkouts") > 0).alias("clients")
    )


def _first(rows: DataFrame, count: int, by, order) -> DataFrame:
    """The first ``count`` rows per ``by``, numbered as ``rank``; each task passes on no more than these."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= count)


def related_pages(views: DataFrame, top: int = RELATED_PAGES, many: int = MANY_PAGES) -> DataFrame:
    """For each page the ``top`` pages that share most of its clients, from rows (clientId, page).

    Clients with up to ``many`` pages add one to each pair of them.  The few
    with more, such as crawlers, are kept as a set on each page instead, and
    two pages share as many of them as their sets have in common.  Pages that
    share only such clients differ by set and number of clients alone, so per
    set the few best pages stand for all others.
    """
    seen = stored_copy(views.select("clientId", "page").distinct(), "page-clients")
    counts = seen.groupBy("clientId").agg(F.count("*").alias("pages")).where(F.col("pages") > many)
    browsers = bounded_broadcast(stored_copy(counts.select("clientId"), "clients-of-many-pages"))
    sets = seen.join(browsers, "clientId", "left_semi").groupBy("page").agg(F.sort_array(F.collect_list("clientId")).alias("browsers"))
    pages = seen.groupBy("page").agg(F.count("*").alias("clients")).join(sets, "page", "left")
    pages = stored_copy(pages.withColumn("browsers", F.coalesce("browsers", F.array().cast("array<string>"))), "pages")
    others = pages.select(F.col("page").alias("other"), F.col("clients").alias("other_clients"), F.col("browsers").alias("other_browsers"))
    share = F.col("together") / (F.col("clients") + F.col("other_clients") - F.col("together"))

    lists = seen.join(browsers, "clientId", "left_anti").groupBy("clientId").agg(F.sort_array(F.collect_list("page")).alias("pages"))
    pairs = lists.select("pages", F.posexplode("pages").alias("at", "page"))
    pairs = pairs.select("page", F.explode(F.slice("pages", F.col("at") + 2, F.size("pages"))).alias("other"))
    pairs = pairs.groupBy("page", "other").agg(F.count("*").alias("together")).join(pages, "page").join(others, "other")
    pairs = pairs.withColumn("together", F.col("together") + F.size(F.array_intersect("browsers", "other_browsers")))
    pairs = pairs.where(F.col("together") >= 2).select("page", "other", "together", share.alias("share"))
    pairs = pairs.select(F.explode(F.array(
        F.struct("page", "other", "together", "share"), F.struct(F.col("other").alias("page"), F.col("page").alias("other"), "together", "share")
    )).alias("pair")).select("pair.*")

    # One more than wanted, as a page may find itself among the best of its own set.
    best = _first(others.where(F.size("other_browsers") >= 2), top + 1, ["other_browsers"], ["other_clients", "other"]).drop("rank")
    browsed = pages.where(F.size("browsers") >= 2)
    members = browsed.select("browsers").distinct().select("browsers", F.explode("browsers").alias("client"))
    common = members.join(members.withColumnRenamed("browsers", "other_browsers"), "client").groupBy("browsers", "other_browsers")
    common = common.agg(F.count("*").alias("together")).where(F.col("together") >= 2)
    found = browsed.select("browsers", "clients").distinct().join(common, "browsers").join(best, "other_browsers").withColumn("share", share)
    found = _first(found, top + 1, ["browsers", "clients"], [F.desc("share"), "other"])
    found = browsed.join(found, ["browsers", "clients"]).where(F.col("page") != F.col("other")).select("page", "other", "together", "share")

    ranked = pairs.unionByName(found).groupBy("page", "other").agg(F.max("together").alias("together"), F.max("share").alias("share"))
    ranked = _first(ranked, top, ["page"], [F.desc("share"), "other"])
    return ranked.select("page", "rank", F.col("other").alias("related_page"), "together", "share")


def visitor_identities(records: DataFrame) -> DataFrame:
    """Each client id and user name with the visitor it belongs to, from rows (clientId, userId).

    Ids seen on one line belong together, and so do ids connected through any
    chain of lines.  The visitor is named by its smallest id.
    """
    client, user = F.concat(F.lit("client:"), "clientId"), F.concat(F.lit("user:"), "userId")
    seen = stored_copy(records.select(client.alias("a"), user.alias("b")).distinct(), "seen-together")
    ids = seen.select(F.explode(F.array("a", "b")).alias("id")).where(F.col("id").isNotNull()).distinct()
    linked = connected_components(seen.dropna())
    sizes = linked.groupBy("component").agg(F.count("*").alias("ids"))
    return ids.join(linked, "id", "left").join(sizes, "component", "left").select(
        "id", F.coalesce("component", "id").alias("visitor"), F.coalesce("ids", F.lit(1).cast("bigint")).alias("ids")
    )


def crawler_clients(events: DataFrame, minute_events: int = BUSY_MINUTE_EVENTS, day_hours: int = BUSY_DAY_HOURS) -> DataFrame:
    """Every client with its signs of automation, from rows (clientId, event_time, useragent).

    Signs: ``agent`` (most of its events name a program as user agent),
    ``pace`` (``minute_events`` or more in one minute) and ``no rest`` (active
    in ``day_hours`` or more hours of one UTC day).  One sign makes a crawler.
    Events without a time count for the first sign only.
    """
    minute = interval_of(F.col("event_time"), 60).alias("minute")
    minutes = events.groupBy("clientId", minute).agg(F.count("*").alias("events"), F.count_if(F.col("useragent").rlike(PROGRAM_AGENT)).alias("program"))
    hour = F.floor(F.col("minute") / 60)
    days = minutes.groupBy("clientId", F.floor(hour / 24).alias("day")).agg(
        F.sum("events").alias("events"), F.sum("program").alias("program"), F.max(F.when(F.col("minute").isNotNull(), F.col("events"))).alias("pace"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, cast(pmod(floor(minute / 60), 24) as int))"))).alias("hours"),
    )
    clients = days.groupBy("clientId").agg(
        F.sum("events").alias("events"), F.sum("program").alias("program_events"),
        F.coalesce(F.max("pace"), F.lit(0)).alias("busiest_minute"), F.coalesce(F.max("hours"), F.lit(0)).cast("bigint").alias("busiest_day_hours"),
    )
    signs = F.array_compact(F.array(
        F.when(F.col("program_events") * 2 > F.col("events"), F.lit("agent")),
        F.when(F.col("busiest_minute") >= minute_events, F.lit("pace")),
        F.when(F.col("busiest_day_hours") >= day_hours, F.lit("no rest")),
    ))
    return clients.withColumn("signs", F.array_join(signs, ", ")).withColumn("crawler", F.col("signs") != "")
