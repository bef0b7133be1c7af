"""Every version of a catalog video, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FETCH_KEY = ("account_id", "video_id", "fetched_at")
# In alphabetical order, as the names of changed fields are listed.
COMPARED = ("duration", "name", "owner_email", "publishing_state", "state", "tags")


def catalog_fetches(catalog: DataFrame) -> DataFrame:
    """What a landed catalog record says in the compared fields; records of one video and time are copies."""
    owner = F.filter("custom_fields", lambda f: f["key"] == "video_owner_email")
    return catalog.select(
        "account_id", F.col("id").alias("video_id"), "fetched_at", "duration", "name",
        F.try_element_at(owner, F.lit(-1))["value"].alias("owner_email"), "publishing_state", "state", "tags",
    ).dropDuplicates(list(FETCH_KEY))


def catalog_history(fetches: DataFrame) -> DataFrame:
    """One row per version of a video: a fetch that differs from the one before in a compared field begins a new one.

    Any difference counts, also in case, white space or tag order; two NULLs are equal. The latest version has no
    ``valid_to``, and the first has nothing in ``changed``. A window holds one video's fetches.
    """
    in_order = Window.partitionBy("account_id", "video_id").orderBy("fetched_at")
    before = F.lag(F.struct(*COMPARED)).over(in_order)
    differs = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in COMPARED]))
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differs)
    begun = fetches.withColumn("before", before).withColumn("changed", changed).where(F.col("before").isNull() | (F.size("changed") > 0))
    return begun.select(
        "account_id", "video_id", F.row_number().over(in_order).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_order).alias("valid_to"), "changed",
        "name", "state", "publishing_state", "duration", "tags", "owner_email",
    )


CATALOG_HISTORY_SQL = """
WITH f AS (
    SELECT DISTINCT ON (account_id, id, fetched_at) account_id, id AS video_id, fetched_at, name, state, publishing_state, duration, tags,
           list_filter(custom_fields, lambda x: x.key = 'video_owner_email')[-1].value AS owner_email
    FROM video_catalog
), p AS (
    SELECT *, row_number() OVER w AS n, lag(name) OVER w AS name0, lag(state) OVER w AS state0, lag(publishing_state) OVER w AS publishing0,
           lag(duration) OVER w AS duration0, lag(tags) OVER w AS tags0, lag(owner_email) OVER w AS owner0
    FROM f WINDOW w AS (PARTITION BY account_id, video_id ORDER BY fetched_at)
), c AS (
    SELECT *, CASE WHEN n = 1 THEN [] ELSE list_filter([
        CASE WHEN duration IS DISTINCT FROM duration0 THEN 'duration' END, CASE WHEN name IS DISTINCT FROM name0 THEN 'name' END,
        CASE WHEN owner_email IS DISTINCT FROM owner0 THEN 'owner_email' END,
        CASE WHEN publishing_state IS DISTINCT FROM publishing0 THEN 'publishing_state' END,
        CASE WHEN state IS DISTINCT FROM state0 THEN 'state' END, CASE WHEN tags IS DISTINCT FROM tags0 THEN 'tags' END
        ], lambda x: x IS NOT NULL) END AS changed
    FROM p
)
SELECT account_id, video_id, CAST(row_number() OVER v AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to,
       changed, name, state, publishing_state, duration, tags, owner_email
FROM c WHERE n = 1 OR len(changed) > 0
WINDOW v AS (PARTITION BY account_id, video_id ORDER BY fetched_at)
"""
