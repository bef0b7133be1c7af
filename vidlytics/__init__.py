"""Video and webcast audience analytics on Spark.

Landed catalog, daily-metric and attendance tables from a video cloud and a
corporate video portal become one keyed daily fact table, a published star and
a set of engagement, trend, device, channel and content reports. Every operator
is a ``DataFrame -> DataFrame`` function; jobs in :mod:`vidlytics.plans` wire
them to table folders.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
