"""Web-shop access-log analytics on Spark.

Decode the log topic into typed events (:mod:`logtally.sources.topic`), derive
page, prefix, country and event time (:mod:`logtally.operators.enrich`), count
them (:mod:`logtally.operators.counters`), report on them
(:mod:`logtally.operators.reports`) and keep exact running totals from a
stream (:mod:`logtally.streaming.counters`).  Every named job is a function of
``(spark, data_dir)`` in :mod:`logtally.plans`; see
:func:`logtally.plans.catalog.jobs`.
"""

__version__ = "0.1.0"
