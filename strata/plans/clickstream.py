"""Clickstream jobs over ``page_views``: batch answers and the streaming jobs' entry points.

Batch questions (last page before a close, sessions, recommendations) run on
the whole table.  The streaming entry points read the same table folder as a
file stream and run each job until the available input is processed, with the
sink and checkpoint in a fresh folder under the shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.cosines import similar_columns
from strata.operators.frames import with_ordinal
from strata.operators.sequences import frequent_sequences
from strata.operators.timeseries import asof_last, gap_sessions
from strata.plans.common import scratch
from strata.plans.social import follower_counts
from strata.sources.tables import read_table, table_path
from strata.streaming import clickstream as streams

SESSION_GAP_SECONDS = 10


def close_last_view(views: DataFrame) -> DataFrame:
    """For each close event, the url the same user last viewed at or before it."""
    closes = views.where(F.col("event_type") == "close").select("user_id", "event_ts")
    seen = views.where(F.col("event_type") == "view").select("user_id", "event_ts", "url")
    out = asof_last(closes, seen, "user_id", "event_ts", "url")
    return out.select("user_id", F.col("event_ts").alias("close_ts"),
                      F.col("last_value").alias("last_view_url"), F.col("last_ts").alias("last_view_ts"))


def user_sessions(views: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Gap sessions: start, end (last event + gap), duration in seconds and events."""
    s = gap_sessions(views, "user_id", "event_ts", gap_seconds)
    return s.select("user_id", F.col("start").alias("session_start"),
                    (F.col("end") + F.make_dt_interval(secs=F.lit(gap_seconds))).alias("session_end"),
                    ((F.unix_micros("end") - F.unix_micros("start")) / 1e6).alias("duration_seconds"),
                    "events")


def closable_sessions(views: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions ended by a gap or at once by a close event."""
    s = gap_sessions(views, "user_id", "event_ts", gap_seconds, close=F.col("event_type") == "close")
    return s.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                    ((F.unix_micros("end") - F.unix_micros("start")) / 1000).cast("bigint").alias("duration_ms"),
                    "events", "closed")


def visitor_retention(views: DataFrame) -> DataFrame:
    """How many visitors come back so many days after their first one, by the day (UTC) of their first visit.

    A user's different days are gathered before the shuffle, so a user with very many views costs no more than one seen daily.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_ts") / 86_400).cast("int"))
    users = views.where("user_id IS NOT NULL AND event_ts IS NOT NULL").groupBy("user_id").agg(F.collect_set(day).alias("days"))
    visits = users.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    counts = visits.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max("visitors").over(Window.partitionBy("first_day"))  # all of them came on day 0
    return counts.select("first_day", "days_later", cohort.alias("cohort"), "visitors", (F.col("visitors") / cohort).alias("share"))


def url_recommendations(views: DataFrame, k: int = 5, seed: int = 42, rank: int = 10) -> DataFrame:
    """Five pages per user from implicit view counts with alternating least squares.

    Users and urls get dense integer ids from distributed ordinals, so ids of
    any size work and no list ever passes through the driver; ``recommendForAllUsers`` scores
    users against items block by block inside Spark.
    """
    from pyspark.ml.recommendation import ALS

    counts = views.groupBy("user_id", "url").agg(F.count(F.lit(1)).cast("float").alias("views"))
    users = with_ordinal(counts.select("user_id").where("user_id IS NOT NULL").distinct(), [F.col("user_id")], "user").select(
        "user_id", (F.col("user") - 1).cast("int").alias("user"))
    items = with_ordinal(counts.select("url").distinct(), [F.col("url")], "item").select(
        "url", (F.col("item") - 1).cast("int").alias("item"))
    data = counts.join(items, "url").join(users, "user_id").select("user", "item", "views")
    als = ALS(userCol="user", itemCol="item", ratingCol="views", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.1, alpha=1.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(data)
    recs = model.recommendForAllUsers(k)
    exploded = recs.select("user", F.posexplode("recommendations").alias("pos", "r")).join(users, "user")
    return (exploded.select("user_id", (F.col("pos") + 1).cast("int").alias("position"),
                            F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score"))
            .join(items, "item").select("user_id", "position", "url", "score"))


def page_sequences(views: DataFrame, share: float = 0.1) -> DataFrame:
    """Pages that at least ``share`` of the visitors view in the same order; repeated rows count once."""
    seen = views.where(F.col("event_type") == "view").distinct()
    return frequent_sequences(seen, "user_id", "event_ts", "url", share).select(F.col("items").alias("pages"), F.col("keys").alias("visitors"))


def similar_pages(views: DataFrame, least: float = 0.1) -> DataFrame:
    """Pairs of pages with the same visitors, whatever they did there."""
    return similar_columns(views, "user_id", "url", least).toDF("url_a", "url_b", "similarity")


# ---------------------------------------------------------------- entry points over a data folder

def load_views(spark, data_dir):
    return read_table(spark, data_dir, "page_views")


def similar_pages_job(spark, data_dir):
    return similar_pages(load_views(spark, data_dir))


def visitor_retention_job(spark, data_dir):
    return visitor_retention(read_table(spark, data_dir, "page_views"))


def page_sequences_job(spark, data_dir):
    return page_sequences(load_views(spark, data_dir))


def close_last_view_job(spark, data_dir):
    return close_last_view(load_views(spark, data_dir))


def stream_sessions_job(spark, data_dir):
    return user_sessions(load_views(spark, data_dir))


def stream_closable_sessions_job(spark, data_dir):
    return closable_sessions(load_views(spark, data_dir))


def url_recommendations_job(spark, data_dir):
    return url_recommendations(load_views(spark, data_dir))


def visitor_profiles(views: DataFrame) -> DataFrame:
    """One row per visitor: first and last event, and maps of event types and url sections to numbers of events.

    A section is the url's first path part, empty where there is none.  Rows without
    an event type are left out of ``by_type``, as a map has no NULL key.
    """
    section = F.coalesce(F.regexp_extract("url", "^/([^/?]*)", 1), F.lit(""))
    rows = (views.groupBy("user_id", "event_type", section.alias("section"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last")))
    kinds = F.array(F.struct(F.lit("type").alias("kind"), F.col("event_type").alias("name")),
                    F.struct(F.lit("section").alias("kind"), F.col("section").alias("name")))
    rows = (rows.select("user_id", "n", "first", "last", F.inline(kinds)).groupBy("user_id", "kind", "name")
            .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))

    def counts(kind: str) -> Column:
        entry = F.when((F.col("kind") == kind) & F.col("name").isNotNull(), F.struct("name", "n"))
        return F.map_from_entries(F.collect_list(entry))

    return rows.groupBy("user_id").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.sum(F.when(F.col("kind") == "section", F.col("n"))).alias("events"),
        counts("type").alias("by_type"), counts("section").alias("by_section"))


def visitor_profiles_job(spark, data_dir):
    return visitor_profiles(read_table(spark, data_dir, "page_views"))


def _stream(spark, data_dir):
    return streams.page_view_stream(spark, table_path(data_dir, "page_views"))


def stream_ingest_page_views_job(spark, data_dir):
    return streams.stream_ingest(_stream(spark, data_dir), scratch(spark, "stream_ingest"))


def stream_dedupe_job(spark, data_dir):
    return streams.stream_dedupe(_stream(spark, data_dir), scratch(spark, "stream_dedupe"))


def stream_url_running_counts_job(spark, data_dir):
    return streams.stream_url_running_counts(_stream(spark, data_dir), scratch(spark, "stream_url_counts"))


def stream_recoverable_counts_job(spark, data_dir):
    return streams.stream_recoverable_counts(_stream(spark, data_dir), scratch(spark, "stream_recoverable"))


def stream_audience_reach_job(spark, data_dir):
    followers = follower_counts(read_table(spark, data_dir, "follow_edges"))
    return streams.stream_audience_reach(_stream(spark, data_dir), followers, scratch(spark, "stream_audience_reach"))


def stream_tumbling_counts_job(spark, data_dir):
    return streams.stream_tumbling_counts(_stream(spark, data_dir), scratch(spark, "stream_tumbling"))


def stream_sliding_counts_job(spark, data_dir):
    return streams.stream_sliding_counts(_stream(spark, data_dir), scratch(spark, "stream_sliding"))


def stream_error_rate_job(spark, data_dir):
    return streams.stream_error_rate(_stream(spark, data_dir), scratch(spark, "stream_error_rate"))


def stream_active_users_job(spark, data_dir):
    return streams.stream_active_users(_stream(spark, data_dir), scratch(spark, "stream_active_users"))


def stream_view_close_join_job(spark, data_dir):
    return streams.stream_view_close_join(_stream(spark, data_dir), _stream(spark, data_dir),
                                          scratch(spark, "stream_view_close"))


def stream_late_data_job(spark, data_dir):
    return streams.stream_late_data(_stream(spark, data_dir), scratch(spark, "stream_late_data"))


def stream_model_scoring_job(spark, data_dir, parts=8):
    """The rows come in the order of their arrival, in several micro-batches."""
    folder = scratch(spark, "stream_scoring")
    load_views(spark, data_dir).repartitionByRange(parts, "arrival_ts").write.parquet(f"{folder}/views")
    return streams.stream_model_scoring(streams.page_view_stream(spark, f"{folder}/views", max_files_per_trigger=1), f"{folder}/work")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

CLOSE_LAST_VIEW_SQL = """
SELECT c.user_id, c.event_ts AS close_ts,
       (SELECT v.url FROM page_views v WHERE v.user_id = c.user_id AND v.event_type = 'view' AND v.event_ts <= c.event_ts
        ORDER BY v.event_ts DESC, v.url DESC LIMIT 1) AS last_view_url,
       (SELECT max(v.event_ts) FROM page_views v WHERE v.user_id = c.user_id AND v.event_type = 'view'
        AND v.event_ts <= c.event_ts) AS last_view_ts
FROM page_views c WHERE c.event_type = 'close'
"""

STREAM_INGEST_PAGE_VIEWS_SQL = "SELECT * FROM page_views"
STREAM_DEDUPE_SQL = "SELECT DISTINCT * FROM page_views"
STREAM_URL_RUNNING_COUNTS_SQL = "SELECT url, count(*) AS views FROM page_views GROUP BY url"
STREAM_RECOVERABLE_COUNTS_SQL = "SELECT url, count(*) AS views FROM page_views WHERE url <> '/' GROUP BY url"

STREAM_TUMBLING_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 minute, event_ts) AS window_start,
       time_bucket(INTERVAL 1 minute, event_ts) + INTERVAL 1 minute AS window_end, url, count(*) AS events
FROM page_views GROUP BY ALL
"""

STREAM_SLIDING_COUNTS_SQL = """
WITH w AS (SELECT url, time_bucket(INTERVAL 5 minute, event_ts) AS b FROM page_views),
     x AS (SELECT url, b AS window_start FROM w UNION ALL SELECT url, b - INTERVAL 5 minute FROM w)
SELECT window_start, window_start + INTERVAL 10 minute AS window_end, url, count(*) AS events FROM x GROUP BY ALL
"""

STREAM_ERROR_RATE_SQL = """
WITH w AS (SELECT url, status, time_bucket(INTERVAL 2 second, event_ts) AS b FROM page_views),
     x AS (SELECT url, status, b - to_seconds(2 * k) AS window_start FROM w, range(15) t(k))
SELECT window_start, url, count(*) AS views, count(*) FILTER (WHERE status <> 200) AS errors,
       (count(*) FILTER (WHERE status <> 200)) / count(*) AS error_rate,
       (count(*) FILTER (WHERE status <> 200)) / count(*) > 0.05 AS flagged
FROM x GROUP BY window_start, url
"""

STREAM_ACTIVE_USERS_SQL = """
WITH w AS (SELECT user_id, time_bucket(INTERVAL 5 second, event_ts) AS b FROM page_views),
     x AS (SELECT user_id, b - to_seconds(5 * k) AS window_start FROM w, range(3) t(k))
SELECT window_start, count(DISTINCT user_id) AS active_users FROM x GROUP BY window_start
"""

STREAM_VIEW_CLOSE_JOIN_SQL = """
SELECT v.user_id, v.event_ts AS view_ts, v.url, c.event_ts AS close_ts
FROM page_views v JOIN page_views c ON v.user_id = c.user_id AND c.event_type = 'close'
 AND c.event_ts >= v.event_ts AND c.event_ts <= v.event_ts + INTERVAL 30 minute
WHERE v.event_type = 'view'
"""

STREAM_SESSIONS_SQL = """
WITH o AS (SELECT user_id, event_ts, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS p FROM page_views),
     f AS (SELECT *, sum(CASE WHEN p IS NULL OR event_ts - p > INTERVAL 10 second THEN 1 ELSE 0 END)
                     OVER (PARTITION BY user_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 10 second AS session_end,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 1e6 AS duration_seconds, count(*) AS events
FROM f GROUP BY user_id, sid
"""

STREAM_CLOSABLE_SESSIONS_SQL = """
WITH o AS (SELECT user_id, event_ts, event_type = 'close' AS c,
                  lag(event_ts) OVER w AS p, lag(event_type = 'close') OVER w AS pc
           FROM page_views WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, CAST(event_type = 'close' AS INTEGER))),
     f AS (SELECT *, sum(CASE WHEN p IS NULL OR event_ts - p > INTERVAL 10 second OR pc THEN 1 ELSE 0 END)
                     OVER (PARTITION BY user_id ORDER BY event_ts, CAST(c AS INTEGER) ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000 AS duration_ms, count(*) AS events,
       arg_max(c, (event_ts, CAST(c AS INTEGER))) AS closed
FROM f GROUP BY user_id, sid
"""

STREAM_AUDIENCE_REACH_SQL = """
WITH f AS (SELECT dst, count(DISTINCT src) AS followers FROM follow_edges WHERE src <> dst GROUP BY dst),
     r AS (SELECT url, count(*) AS views, CAST(coalesce(sum(followers), 0) AS BIGINT) AS reach
           FROM page_views v LEFT JOIN f ON v.user_id = f.dst GROUP BY url)
SELECT *, CAST(rank() OVER (ORDER BY reach DESC) AS INTEGER) AS rank FROM r
"""

SIMILAR_PAGES_SQL = """
WITH v AS (SELECT DISTINCT user_id, url FROM page_views), n AS (SELECT url, count(*) AS n FROM v GROUP BY url)
SELECT a.url AS url_a, b.url AS url_b, count(*) / sqrt(any_value(na.n) * any_value(nb.n)) AS similarity
FROM v a JOIN v b ON a.user_id = b.user_id AND a.url < b.url JOIN n na ON na.url = a.url JOIN n nb ON nb.url = b.url
GROUP BY a.url, b.url HAVING similarity >= 0.1
"""

VISITOR_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day FROM page_views),
     f AS (SELECT user_id, day, min(day) OVER (PARTITION BY user_id) AS first_day FROM d),
     c AS (SELECT first_day, count(DISTINCT user_id) AS cohort FROM f GROUP BY 1)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, cohort, count(*) AS visitors, count(*) / cohort AS share
FROM f JOIN c USING (first_day) GROUP BY first_day, day, cohort
"""
