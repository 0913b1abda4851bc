"""Incident register jobs.

Two registers describe the same kind of event: ``incidents`` (one-letter race
codes, ISO dates) and ``encounters`` (long labels, US dates, a year column).
Reports are trends, top-k shares, rankings and contingency statistics; the
linked breakdown joins the two registers on their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.parsing import parse_iso_date
from strata.operators.distributions import histogram_stacked
from strata.plans.common import default_store
from strata.sources.collections import publish_reports, read_collection
from strata.sources.tables import read_table
from strata.operators.scalars import with_scalars

# How many values of each dimension the linked breakdown keeps (None keeps all).
BREAKDOWN_LIMITS = [("race", 4), ("gender", None), ("state", 5), ("armed", 5)]
THREAT_LEVELS = ["attack", "other", "undetermined"]


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows in which every column is NULL; repeated rows stay."""
    return df.dropna(how="all")


def incident_year(df: DataFrame) -> DataFrame:
    """Year of a real ``yyyy-MM-dd`` date, else NULL."""
    return df.withColumn("year", F.year(parse_iso_date("date")).cast("int"))


def incident_yearly_trend(encounters: DataFrame, since: int = 2011) -> DataFrame:
    return (encounters.where(F.col("year") >= since).groupBy("year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("incidents")))


def average_incidents_per_year(incidents: DataFrame) -> DataFrame:
    """Mean of the yearly counts over the years that have rows."""
    yearly = (incident_year(incidents).where(F.col("year").isNotNull())
              .groupBy("year").agg(F.count(F.lit(1)).alias("n")))
    return yearly.agg(F.count(F.lit(1)).cast("bigint").alias("years"),
                      F.avg("n").alias("average_per_year"))


def share_caption(share, label):
    """``"12.5% (label)"``: the rounded share without padding zeros, then the label."""
    text = F.regexp_replace(share.cast("decimal(38,2)").cast("string"), r"\.?0+$", "")
    return F.concat(text, F.lit("% ("), label, F.lit(")"))


def top_manner_shares(incidents: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent manners of death with their share of all non-null rows."""
    data = incidents.where(F.col("manner_of_death").isNotNull())
    counts = data.groupBy("manner_of_death").agg(F.count(F.lit(1)).alias("incidents"))
    total = data.agg(F.count(F.lit(1)).alias("__total"))
    top = counts.orderBy(F.col("incidents").desc(), F.col("manner_of_death").asc()).limit(k)
    # ``total`` is a single scalar row.
    share = F.bround(F.lit(100.0) * F.col("incidents") / F.col("__total"), 2)
    w = Window.orderBy(F.col("incidents").desc(), F.col("manner_of_death").asc())
    return (with_scalars(top, total)
            .select("manner_of_death", F.col("incidents").cast("bigint"), share.alias("share"),
                    share_caption(share, F.col("manner_of_death")).alias("caption"),
                    F.row_number().over(w).cast("int").alias("rank")))


def linked_incident_breakdown(incidents: DataFrame, encounters: DataFrame) -> DataFrame:
    """Join the registers on id and rank the values of race, gender, state and weapon.

    Each side is first reduced to counts per (id, attributes), so repeated ids
    multiply counts rather than rows: the join never materialises the product
    of the copies of a hot id.
    """
    left = (incidents.where(F.col("id").isNotNull()).groupBy("id", "state", "armed")
            .agg(F.count(F.lit(1)).alias("__n1")))
    right = (encounters.where(F.col("unique_id").isNotNull())
             .groupBy(F.col("unique_id").alias("id"), "race", F.col("subject_gender").alias("gender"))
             .agg(F.count(F.lit(1)).alias("__n2")))
    joined = left.join(right, "id").select("state", "armed", "race", "gender",
                                          (F.col("__n1") * F.col("__n2")).alias("__w"))
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                     for d, _ in BREAKDOWN_LIMITS])
    counts = (joined.select(F.explode(dims).alias("d"), "__w")
              .groupBy("d.dimension", "d.value").agg(F.sum("__w").cast("bigint").alias("frequency")))
    # The window runs over the aggregated (dimension, value) counts: a few categorical values each.
    w = Window.partitionBy("dimension").orderBy(F.col("frequency").desc(), F.col("value").asc_nulls_last())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    keep = None
    for d, k in BREAKDOWN_LIMITS:
        c = (F.col("dimension") == d) & (F.lit(True) if k is None else (F.col("rank") <= k))
        keep = c if keep is None else keep | c
    return ranked.where(keep).select("dimension", "value", "frequency", "rank")


def incident_cross_tab(incidents: DataFrame) -> DataFrame:
    """Race against threat level: one row per race with a column per level and the total."""
    t = F.col("threat_level")
    return (incidents.groupBy("race")
            .agg(*[F.count_if(t == lvl).cast("bigint").alias(lvl) for lvl in THREAT_LEVELS],
                 F.count(F.lit(1)).cast("bigint").alias("total")))


def incident_race_threat_test(incidents: DataFrame) -> DataFrame:
    """Chi-square statistic of independence between race and threat level.

    Over the full race x level grid, sum((O - E)^2 / E) = sum(O^2 / E) - n, and
    empty cells contribute nothing to the first sum, so only observed cells are
    needed: no grid is built.
    """
    data = incidents.where(F.col("race").isNotNull() & F.col("threat_level").isNotNull())
    cells = data.groupBy("race", "threat_level").agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("race").agg(F.sum("o").alias("r"))
    cols = cells.groupBy("threat_level").agg(F.sum("o").alias("c"))
    totals = cells.agg(F.sum("o").alias("n"), F.count_distinct("race").alias("nr"),
                       F.count_distinct("threat_level").alias("nc"))
    # ``totals`` is a single scalar row.
    j = with_scalars(cells.join(rows, "race").join(cols, "threat_level"), totals)
    return (j.groupBy("n", "nr", "nc")
            .agg(F.sum((F.col("o") / F.col("r")) * (F.col("o") / F.col("c")) * F.col("n")).alias("s"))
            .select((F.col("s") - F.col("n")).alias("statistic"),
                    ((F.col("nr") - 1) * (F.col("nc") - 1)).cast("int").alias("degrees_of_freedom"),
                    F.col("n").cast("bigint")))


def age_histogram(incidents: DataFrame, width: float = 5.0) -> DataFrame:
    h = histogram_stacked(incidents.select("race", "age"), "age", width, "race")
    return h.select("race", "bin_center", "count", "stack_top")


def incident_state_ranks(incidents: DataFrame) -> DataFrame:
    """Rank states by incidents within each year (ties share), with the share of the year."""
    counts = (incident_year(incidents).where(F.col("year").isNotNull() & F.col("state").isNotNull())
              .groupBy("year", "state").agg(F.count(F.lit(1)).alias("incidents")))
    # Windows run over the aggregated (year, state) table, one small partition per year.
    w = Window.partitionBy("year").orderBy(F.col("incidents").desc())
    total = F.sum("incidents").over(Window.partitionBy("year"))
    return counts.select("year", "state", F.col("incidents").cast("bigint"),
                         F.rank().over(w).cast("int").alias("rank"),
                         F.dense_rank().over(w).cast("int").alias("dense_rank"),
                         (F.lit(100.0) * F.col("incidents") / total).alias("pct_of_year"))


def encounters_without_incident(incidents: DataFrame, encounters: DataFrame) -> DataFrame:
    ids = incidents.where(F.col("id").isNotNull()).select(F.col("id").alias("unique_id"))
    return encounters.join(ids, "unique_id", "left_anti").select("unique_id", "state", "year")


def register_full_match(incidents: DataFrame, encounters: DataFrame) -> DataFrame:
    """Every id of either register, which registers hold it and its state in each."""
    a = (incidents.where(F.col("id").isNotNull()).groupBy("id")
         .agg(F.max("state").alias("incident_state")).withColumn("__a", F.lit(True)))
    b = (encounters.where(F.col("unique_id").isNotNull()).groupBy(F.col("unique_id").alias("id"))
         .agg(F.max("state").alias("encounter_state")).withColumn("__b", F.lit(True)))
    j = a.join(b, "id", "full")
    return j.select("id", F.coalesce("__a", F.lit(False)).alias("in_incidents"),
                    F.coalesce("__b", F.lit(False)).alias("in_encounters"),
                    "incident_state", "encounter_state")


def run_incident_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Whole incident analysis: clean both registers, publish the reports, return the breakdown."""
    store = store or default_store(spark, data_dir)
    incidents = drop_empty_rows(read_table(spark, data_dir, "incidents"))
    encounters = drop_empty_rows(read_table(spark, data_dir, "encounters"))
    reports = [
        ("drop_empty_incidents", incidents),
        ("incident_yearly_trend", incident_yearly_trend(encounters)),
        ("average_incidents_per_year", average_incidents_per_year(incidents)),
        ("top_manner_shares", top_manner_shares(incidents)),
        ("linked_incident_breakdown", linked_incident_breakdown(incidents, encounters)),
    ]
    publish_reports(reports, store, base=incidents)
    return read_collection(spark, store, "linked_incident_breakdown")


# ---------------------------------------------------------------- entry points over a data folder

def load_incidents(spark, data_dir):
    # Only for jobs that count rows with NULLs: the others drop empty rows by the columns they need.
    return drop_empty_rows(read_table(spark, data_dir, "incidents"))


def drop_empty_incidents_job(spark, data_dir):
    return load_incidents(spark, data_dir)


def incident_yearly_trend_job(spark, data_dir):
    return incident_yearly_trend(read_table(spark, data_dir, "encounters"))


def average_incidents_per_year_job(spark, data_dir):
    return average_incidents_per_year(read_table(spark, data_dir, "incidents"))


def top_manner_shares_job(spark, data_dir):
    return top_manner_shares(read_table(spark, data_dir, "incidents"))


def linked_incident_breakdown_job(spark, data_dir):
    # Rows with an id are never empty, so the join needs no empty-row pass (and reads three columns).
    return linked_incident_breakdown(read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "encounters"))


def incident_cross_tab_job(spark, data_dir):
    return incident_cross_tab(load_incidents(spark, data_dir))


def incident_race_threat_test_job(spark, data_dir):
    return incident_race_threat_test(read_table(spark, data_dir, "incidents"))


def age_histogram_job(spark, data_dir):
    return age_histogram(read_table(spark, data_dir, "incidents"))


def incident_state_ranks_job(spark, data_dir):
    return incident_state_ranks(read_table(spark, data_dir, "incidents"))


def encounters_without_incident_job(spark, data_dir):
    # Only non-null incident ids are used, and such rows are never empty.
    return encounters_without_incident(read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "encounters"))


def register_full_match_job(spark, data_dir):
    return register_full_match(read_table(spark, data_dir, "incidents"), read_table(spark, data_dir, "encounters"))


def incident_report_job(spark, data_dir):
    return run_incident_report(spark, data_dir)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_NONEMPTY = ("NOT (id IS NULL AND name IS NULL AND date IS NULL AND manner_of_death IS NULL AND armed IS NULL "
             "AND age IS NULL AND gender IS NULL AND race IS NULL AND city IS NULL AND state IS NULL "
             "AND signs_of_mental_illness IS NULL AND threat_level IS NULL AND flee IS NULL AND body_camera IS NULL)")

DROP_EMPTY_INCIDENTS_SQL = f"SELECT * FROM incidents WHERE {_NONEMPTY}"

_YEAR = ("CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN year(try_strptime(date, '%Y-%m-%d')) END AS INTEGER)")

INCIDENT_YEARLY_TREND_SQL = "SELECT year, count(*) AS incidents FROM encounters WHERE year >= 2011 GROUP BY year"

AVERAGE_INCIDENTS_PER_YEAR_SQL = f"""
SELECT count(*) AS years, avg(n) AS average_per_year FROM (
  SELECT {_YEAR} AS year, count(*) AS n FROM incidents WHERE {_NONEMPTY} GROUP BY 1) WHERE year IS NOT NULL
"""

TOP_MANNER_SHARES_SQL = f"""
WITH c AS (SELECT manner_of_death, count(*) AS incidents FROM incidents
           WHERE {_NONEMPTY} AND manner_of_death IS NOT NULL GROUP BY 1),
     t AS (SELECT sum(incidents) AS total FROM c),
     k AS (SELECT c.*, round_even(100.0 * incidents / total, 2) AS share,
                  row_number() OVER (ORDER BY incidents DESC, manner_of_death) AS rank FROM c, t)
SELECT manner_of_death, incidents, share,
       regexp_replace(CAST(CAST(share AS DECIMAL(38,2)) AS VARCHAR), '\\.?0+$', '') || '% (' || manner_of_death || ')' AS caption,
       CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 3
"""

LINKED_INCIDENT_BREAKDOWN_SQL = f"""
WITH j AS (SELECT e.race, e.subject_gender AS gender, i.state, i.armed
           FROM ({DROP_EMPTY_INCIDENTS_SQL}) i JOIN encounters e ON i.id = e.unique_id),
     d AS (SELECT 'race' AS dimension, race AS value, count(*) AS frequency FROM j GROUP BY 2
           UNION ALL SELECT 'gender', gender, count(*) FROM j GROUP BY 2
           UNION ALL SELECT 'state', state, count(*) FROM j GROUP BY 2
           UNION ALL SELECT 'armed', armed, count(*) FROM j GROUP BY 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY frequency DESC, value ASC NULLS LAST) AS INTEGER) AS rank FROM d)
SELECT dimension, value, frequency, rank FROM r
WHERE (dimension = 'race' AND rank <= 4) OR dimension = 'gender' OR (dimension IN ('state', 'armed') AND rank <= 5)
"""

INCIDENT_CROSS_TAB_SQL = f"""
SELECT race, count(*) FILTER (WHERE threat_level = 'attack') AS attack,
       count(*) FILTER (WHERE threat_level = 'other') AS other,
       count(*) FILTER (WHERE threat_level = 'undetermined') AS undetermined, count(*) AS total
FROM incidents WHERE {_NONEMPTY} GROUP BY race
"""

INCIDENT_RACE_THREAT_TEST_SQL = f"""
WITH d AS (SELECT race, threat_level FROM incidents WHERE {_NONEMPTY} AND race IS NOT NULL AND threat_level IS NOT NULL),
     o AS (SELECT race, threat_level, count(*) AS o FROM d GROUP BY ALL),
     r AS (SELECT race, count(*) AS r FROM d GROUP BY ALL),
     c AS (SELECT threat_level, count(*) AS c FROM d GROUP BY ALL),
     n AS (SELECT count(*) AS n FROM d),
     g AS (SELECT r.race, c.threat_level, r.r, c.c, coalesce(o.o, 0) AS o FROM r CROSS JOIN c
           LEFT JOIN o ON o.race = r.race AND o.threat_level = c.threat_level)
SELECT sum((o - r * c / n) * (o - r * c / n) / (r * c / n)) AS statistic,
       CAST(((SELECT count(*) FROM r) - 1) * ((SELECT count(*) FROM c) - 1) AS INTEGER) AS degrees_of_freedom,
       max(n) AS n
FROM g CROSS JOIN n
"""

AGE_HISTOGRAM_SQL = f"""
WITH d AS (SELECT race, age FROM incidents WHERE {_NONEMPTY} AND age IS NOT NULL),
     b AS (SELECT race, CAST(5 * CASE WHEN age = (SELECT min(age) FROM d) AND age / 5.0 - 0.5 = floor(age / 5.0 - 0.5)
                                      THEN ceil(age / 5.0 - 0.5) + 1 ELSE ceil(age / 5.0 - 0.5) END AS DOUBLE) AS bin_center FROM d),
     c AS (SELECT race, bin_center, count(*) AS count FROM b GROUP BY ALL)
SELECT race, bin_center, count,
       sum(count) OVER (PARTITION BY bin_center ORDER BY race ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stack_top
FROM c
"""

INCIDENT_STATE_RANKS_SQL = f"""
WITH c AS (SELECT {_YEAR} AS year, state, count(*) AS incidents FROM incidents WHERE {_NONEMPTY} GROUP BY 1, 2)
SELECT year, state, incidents, CAST(rank() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY year ORDER BY incidents DESC) AS INTEGER) AS dense_rank,
       100.0 * incidents / sum(incidents) OVER (PARTITION BY year) AS pct_of_year
FROM c WHERE year IS NOT NULL AND state IS NOT NULL
"""

ENCOUNTERS_WITHOUT_INCIDENT_SQL = """
SELECT unique_id, state, year FROM encounters e
WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.id = e.unique_id)
"""

REGISTER_FULL_MATCH_SQL = """
WITH a AS (SELECT id, max(state) AS incident_state FROM incidents WHERE id IS NOT NULL GROUP BY id),
     b AS (SELECT unique_id AS id, max(state) AS encounter_state FROM encounters WHERE unique_id IS NOT NULL GROUP BY 1)
SELECT coalesce(a.id, b.id) AS id, a.id IS NOT NULL AS in_incidents, b.id IS NOT NULL AS in_encounters,
       incident_state, encounter_state
FROM a FULL OUTER JOIN b ON a.id = b.id
"""

INCIDENT_REPORT_SQL = LINKED_INCIDENT_BREAKDOWN_SQL
