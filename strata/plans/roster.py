"""Flat student roster jobs.

The roster arrives as a CSV export with every value as text: dates in two
orders, numbers that do not parse, misspelt campus names and a misspelt status.
``clean_roster`` fixes all of it in one projection; every report is computed
from that one cleaned base, and ``run_roster_etl`` publishes them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import format_dmy, parse_decimal, parse_dmy, parse_mdy
from strata.operators.ranking import rank_by_value
from strata.operators.distributions import null_safe_join
from strata.operators.scalars import with_scalars
from strata.plans.common import default_store, published_reports, scratch
from strata.sources.collections import (export_report_csv, publish_reports, read_collection,
                                       read_report_csv)
from strata.sources.tables import read_text_table

ROSTER_COLUMNS = ["nom", "prenom", "sexe", "birthdate", "pays_de_residence", "nationalite",
                  "universite", "campus", "annee_en_cours", "date_admission", "diplome",
                  "activite", "ects", "etude", "type_contrat", "debut_contrat", "duree_contrat",
                  "entreprise"]

HOME_SCHOOL = "NORTHGATE"

# Known misspellings of campus names and the canonical name each stands for.
CAMPUS_SPELLINGS = {
    "Brenval": "BRENVAL", "BRV": "BRENVAL", "brenvall": "BRENVAL",
    "CORDISS": "CORDIS", "kordis": "CORDIS",
    "lumin": "LUMEN", "LUM": "LUMEN",
    "marsen ": "MARSEN",
    "Ostraa": "OSTRA",
    "PELIN": "PELLIN",
}

# Reference position (longitude, latitude) of each canonical campus.
CAMPUS_POSITIONS = [
    ("BRENVAL", 2.10, 47.90),
    ("CORDIS", 4.80, 45.70),
    ("LUMEN", 3.06, 50.63),
    ("MARSEN", 5.37, 43.30),
    ("OSTRA", -1.55, 47.22),
    ("PELLIN", 7.75, 48.58),
]


def _recode(col: str, mapping: dict[str, str]):
    expr = F.col(col)
    out = None
    for wrong, right in mapping.items():
        out = (F.when(expr == wrong, F.lit(right)) if out is None
               else out.when(expr == wrong, F.lit(right)))
    return out.otherwise(expr) if out is not None else expr


def clean_roster(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows, normalise dates and numbers, derive the diploma flag, fix spellings.

    Dates come out as ``dd/MM/yyyy`` text; ``ects``, ``duree_contrat`` and
    ``annee_en_cours`` become doubles (NULL when not a clean number).  The
    status is recoded before anything reads it, so ``stope`` never survives.
    """
    complete = raw.dropna(how="any", subset=ROSTER_COLUMNS)
    ects = parse_decimal("ects")
    exprs = {
        "birthdate": format_dmy(parse_mdy("birthdate")),
        "annee_en_cours": parse_decimal("annee_en_cours"),
        "date_admission": format_dmy(parse_dmy("date_admission")),
        "diplome": F.when(ects >= 300, F.lit("VRAI")).otherwise(F.lit("FAUX")),
        "ects": ects,
        "etude": F.when(F.col("etude") == "stope", F.lit("stop")).otherwise(F.col("etude")),
        "campus": _recode("campus", CAMPUS_SPELLINGS),
        "debut_contrat": format_dmy(parse_mdy("debut_contrat")),
        "duree_contrat": parse_decimal("duree_contrat"),
    }
    return complete.select([exprs[c].alias(c) if c in exprs else F.col(c) for c in ROSTER_COLUMNS])


def roster_outcomes(roster: DataFrame) -> DataFrame:
    """Graduates (ects >= 300) and dropouts (status stop), flagged; a row can be both."""
    grad = F.coalesce(F.col("ects") >= 300, F.lit(False))
    drop = F.coalesce(F.col("etude") == "stop", F.lit(False))
    return (roster.select("nom", "prenom", "universite", "campus", "ects", "etude",
                          grad.alias("graduate"), drop.alias("dropout"))
            .where(F.col("graduate") | F.col("dropout")))


def roster_headcounts(roster: DataFrame) -> DataFrame:
    """Students per campus, per activity and overall, from one grouping-sets aggregate."""
    agg = (roster.groupingSets([["campus"], ["activite"], []], "campus", "activite")
           .agg(F.count(F.lit(1)).alias("students"),
                F.grouping("campus").alias("__gc"), F.grouping("activite").alias("__ga")))
    dimension = (F.when((F.col("__gc") == 0), F.lit("campus"))
                 .when(F.col("__ga") == 0, F.lit("activite")).otherwise(F.lit("all")))
    value = F.when(F.col("__gc") == 0, F.col("campus")).when(F.col("__ga") == 0, F.col("activite"))
    return agg.select(dimension.alias("dimension"), value.alias("value"),
                      F.col("students").cast("bigint"))


def average_contract_length(roster: DataFrame) -> DataFrame:
    """Sum of contract months over the count of named rows (rows without a length still count)."""
    return roster.agg(F.try_divide(F.sum("duree_contrat"), F.count("nom").cast("double"))
                      .alias("average_contract_length"))


def employer_ranking(roster: DataFrame, school: str = HOME_SCHOOL) -> DataFrame:
    """Employers of one school's students by students taken; ties share a rank."""
    counts = (roster.where(F.col("universite") == school)
              .groupBy("entreprise").agg(F.count(F.lit(1)).cast("bigint").alias("students")))
    return rank_by_value(counts, "students").select("entreprise", "students", "rank")


def competitor_schools(roster: DataFrame, school: str = HOME_SCHOOL) -> DataFrame:
    """Every other school on the roster, once (names compared exactly)."""
    return roster.where(F.col("universite") != school).select("universite").distinct()


def contracts_by_campus(roster: DataFrame, kind: str = "Contrat Pro") -> DataFrame:
    """Number of contracts of one type per campus."""
    return (roster.where(F.col("type_contrat") == kind)
            .groupBy("campus").agg(F.count(F.lit(1)).cast("bigint").alias("contracts"))
            .select("campus", F.lit(kind).alias("type_contrat"), "contracts"))


def school_enrolment(roster: DataFrame, school: str = HOME_SCHOOL) -> DataFrame:
    """One school's distinct students per campus, plus a total row with a NULL campus."""
    students = roster.where(F.col("universite") == school).select("nom", "prenom", "campus").distinct()
    return (students.rollup("campus").agg(F.count(F.lit(1)).cast("bigint").alias("students"))
            .select("campus", "students"))


def campus_positions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CAMPUS_POSITIONS, "campus string, longitude double, latitude double")


def campus_coordinates(roster: DataFrame, default: tuple[float, float] = (0.0, 0.0)) -> DataFrame:
    """Each distinct campus with its reference position; unknown campuses get ``default``.

    The reference table has six rows, so it is broadcast.
    """
    ref = campus_positions(roster.sparkSession)
    campuses = roster.select("campus").distinct()
    return (campuses.join(F.broadcast(ref), "campus", "left")
            .select("campus", F.coalesce("longitude", F.lit(default[0])).alias("longitude"),
                    F.coalesce("latitude", F.lit(default[1])).alias("latitude")))


def roster_ages(roster: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Age in calendar years at ``as_of`` (birthday ignored)."""
    birth = F.to_date(F.col("birthdate"), "dd/MM/yyyy")
    return roster.select("nom", "prenom", "birthdate",
                         (F.year(F.lit(as_of).cast("date")) - F.year(birth)).cast("int").alias("age"))


def campus_activity_grid(roster: DataFrame) -> DataFrame:
    """Students for every (campus, activity) pair, zero where none.

    The roster is counted once; the pairs are built from the distinct values in
    the counts, one array of activities beside each campus.
    """
    cells = roster.groupBy("campus", "activite").agg(F.count(F.lit(1)).alias("students"))
    activities = cells.agg(F.collect_set(F.struct("activite")).alias("__activities"))
    pairs = with_scalars(cells.select("campus").distinct(), activities).select("campus", F.explode("__activities").alias("a")).select("campus", "a.activite")
    return (null_safe_join(pairs, cells, ["campus", "activite"], "left")
            .select("campus", "activite", F.coalesce("students", F.lit(0)).cast("bigint").alias("students")))


def roster_row_digests(raw: DataFrame) -> DataFrame:
    """SHA-256 of each distinct raw row (values joined by ``|``, NULL as ``\\N``) and its copies."""
    text = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("\\N")) for c in ROSTER_COLUMNS])
    return (raw.select(F.sha2(text, 256).alias("digest"))
            .groupBy("digest").agg(F.count(F.lit(1)).cast("bigint").alias("copies")))


def headcounts_csv_export(roster: DataFrame, path: str) -> DataFrame:
    """Write the headcounts as a quoted CSV extract, read it back and check it is unchanged."""
    counts = roster_headcounts(roster)
    export_report_csv(counts, path)
    back = read_report_csv(roster.sparkSession, path, counts.schema)
    if counts.exceptAll(back).limit(1).count() or back.exceptAll(counts).limit(1).count():
        raise ValueError("the CSV extract does not read back unchanged")
    return back


def roster_reports(roster: DataFrame) -> list[tuple[str, DataFrame]]:
    """Every roster report, each under its own collection name."""
    return [
        ("clean_roster", roster),
        ("roster_outcomes", roster_outcomes(roster)),
        ("roster_headcounts", roster_headcounts(roster)),
        ("average_contract_length", average_contract_length(roster)),
        ("employer_ranking", employer_ranking(roster)),
        ("competitor_schools", competitor_schools(roster)),
        ("contracts_by_campus", contracts_by_campus(roster)),
        ("school_enrolment", school_enrolment(roster)),
        ("campus_coordinates", campus_coordinates(roster)),
        ("roster_ages", roster_ages(roster)),
    ]


def run_roster_etl(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Whole roster job: clean once, publish every report under a distinct name."""
    store = store or default_store(spark, data_dir)
    base = load_clean_roster(spark, data_dir)
    publish_reports(roster_reports(base), store, base=base)
    return read_collection(spark, store, "clean_roster")


def report_sql(spark: SparkSession, store: str, sql: str, names: list[str]) -> DataFrame:
    """Ad-hoc SQL over published reports, each exposed as a temporary view of its name."""
    for name in names:
        read_collection(spark, store, name).createOrReplaceTempView(name)
    return spark.sql(sql)


# Campus headcounts next to each campus's position, as a reporting tool would ask.
CAMPUS_HEADCOUNT_POSITIONS_SQL = """
SELECT h.value AS campus, h.students, c.longitude, c.latitude
FROM roster_headcounts h JOIN campus_coordinates c ON h.value = c.campus
WHERE h.dimension = 'campus'
"""


# ---------------------------------------------------------------- entry points over a data folder

def load_clean_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_roster(read_text_table(spark, data_dir, "roster"))


def clean_roster_job(spark, data_dir):
    return load_clean_roster(spark, data_dir)


def roster_outcomes_job(spark, data_dir):
    return roster_outcomes(load_clean_roster(spark, data_dir))


def roster_headcounts_job(spark, data_dir):
    return roster_headcounts(load_clean_roster(spark, data_dir))


def average_contract_length_job(spark, data_dir):
    return average_contract_length(load_clean_roster(spark, data_dir))


def employer_ranking_job(spark, data_dir):
    return employer_ranking(load_clean_roster(spark, data_dir))


def competitor_schools_job(spark, data_dir):
    return competitor_schools(load_clean_roster(spark, data_dir))


def contracts_by_campus_job(spark, data_dir):
    return contracts_by_campus(load_clean_roster(spark, data_dir))


def school_enrolment_job(spark, data_dir):
    return school_enrolment(load_clean_roster(spark, data_dir))


def campus_coordinates_job(spark, data_dir):
    return campus_coordinates(load_clean_roster(spark, data_dir))


def roster_ages_job(spark, data_dir):
    return roster_ages(load_clean_roster(spark, data_dir))


def campus_activity_grid_job(spark, data_dir):
    return campus_activity_grid(load_clean_roster(spark, data_dir))


def roster_row_digests_job(spark, data_dir):
    return roster_row_digests(read_text_table(spark, data_dir, "roster"))


def headcounts_csv_export_job(spark, data_dir):
    return headcounts_csv_export(load_clean_roster(spark, data_dir), scratch(spark, "headcounts_csv"))


def roster_etl_job(spark, data_dir):
    return run_roster_etl(spark, data_dir)


def report_sql_queries_job(spark, data_dir):
    store = published_reports(spark, data_dir, run_roster_etl, "roster")
    return report_sql(spark, store, CAMPUS_HEADCOUNT_POSITIONS_SQL,
                      ["roster_headcounts", "campus_coordinates"])


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

def _sql_decimal(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) END")


def _sql_date(c: str, fmt: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN strftime(try_strptime({c}, '{fmt}'), '%d/%m/%Y') END")


_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in ROSTER_COLUMNS)

CLEAN_ROSTER_SQL = f"""
SELECT nom, prenom, sexe, {_sql_date('birthdate', '%m/%d/%Y')} AS birthdate, pays_de_residence, nationalite,
       universite,
       CASE campus WHEN 'Brenval' THEN 'BRENVAL' WHEN 'BRV' THEN 'BRENVAL' WHEN 'brenvall' THEN 'BRENVAL'
                   WHEN 'CORDISS' THEN 'CORDIS' WHEN 'kordis' THEN 'CORDIS' WHEN 'lumin' THEN 'LUMEN'
                   WHEN 'LUM' THEN 'LUMEN' WHEN 'marsen ' THEN 'MARSEN' WHEN 'Ostraa' THEN 'OSTRA'
                   WHEN 'PELIN' THEN 'PELLIN' ELSE campus END AS campus,
       {_sql_decimal('annee_en_cours')} AS annee_en_cours, {_sql_date('date_admission', '%d/%m/%Y')} AS date_admission,
       CASE WHEN {_sql_decimal('ects')} >= 300 THEN 'VRAI' ELSE 'FAUX' END AS diplome, activite,
       {_sql_decimal('ects')} AS ects, CASE WHEN etude = 'stope' THEN 'stop' ELSE etude END AS etude, type_contrat,
       {_sql_date('debut_contrat', '%m/%d/%Y')} AS debut_contrat, {_sql_decimal('duree_contrat')} AS duree_contrat,
       entreprise
FROM roster WHERE {_NOT_NULL}
"""

ROSTER_OUTCOMES_SQL = f"""
SELECT nom, prenom, universite, campus, ects, etude, coalesce(ects >= 300, false) AS graduate,
       coalesce(etude = 'stop', false) AS dropout
FROM ({CLEAN_ROSTER_SQL}) r WHERE coalesce(ects >= 300, false) OR coalesce(etude = 'stop', false)
"""

ROSTER_HEADCOUNTS_SQL = f"""
WITH r AS ({CLEAN_ROSTER_SQL})
SELECT 'campus' AS dimension, campus AS value, count(*) AS students FROM r GROUP BY campus
UNION ALL SELECT 'activite', activite, count(*) FROM r GROUP BY activite
UNION ALL SELECT 'all', NULL, count(*) FROM r
"""

AVERAGE_CONTRACT_LENGTH_SQL = f"""
SELECT sum(duree_contrat) / nullif(count(nom), 0) AS average_contract_length FROM ({CLEAN_ROSTER_SQL}) r
"""

EMPLOYER_RANKING_SQL = f"""
SELECT entreprise, students, CAST(rank() OVER (ORDER BY students DESC) AS INTEGER) AS rank
FROM (SELECT entreprise, count(*) AS students FROM ({CLEAN_ROSTER_SQL}) r
      WHERE universite = 'NORTHGATE' GROUP BY entreprise)
"""

COMPETITOR_SCHOOLS_SQL = f"""
SELECT DISTINCT universite FROM ({CLEAN_ROSTER_SQL}) r WHERE universite <> 'NORTHGATE'
"""

CONTRACTS_BY_CAMPUS_SQL = f"""
SELECT campus, 'Contrat Pro' AS type_contrat, count(*) AS contracts FROM ({CLEAN_ROSTER_SQL}) r
WHERE type_contrat = 'Contrat Pro' GROUP BY campus
"""

SCHOOL_ENROLMENT_SQL = f"""
WITH s AS (SELECT DISTINCT nom, prenom, campus FROM ({CLEAN_ROSTER_SQL}) r WHERE universite = 'NORTHGATE')
SELECT campus, count(*) AS students FROM s GROUP BY campus
UNION ALL SELECT NULL, count(*) FROM s
"""

CAMPUS_COORDINATES_SQL = f"""
WITH ref(campus, longitude, latitude) AS (VALUES ('BRENVAL', 2.10, 47.90), ('CORDIS', 4.80, 45.70),
     ('LUMEN', 3.06, 50.63), ('MARSEN', 5.37, 43.30), ('OSTRA', -1.55, 47.22), ('PELLIN', 7.75, 48.58))
SELECT c.campus, CAST(coalesce(ref.longitude, 0) AS DOUBLE) AS longitude, CAST(coalesce(ref.latitude, 0) AS DOUBLE) AS latitude
FROM (SELECT DISTINCT campus FROM ({CLEAN_ROSTER_SQL}) r) c LEFT JOIN ref ON c.campus = ref.campus
"""

ROSTER_AGES_SQL = f"""
SELECT nom, prenom, birthdate, CAST(2025 - year(strptime(birthdate, '%d/%m/%Y')) AS INTEGER) AS age
FROM ({CLEAN_ROSTER_SQL}) r
"""

CAMPUS_ACTIVITY_GRID_SQL = f"""
WITH r AS ({CLEAN_ROSTER_SQL})
SELECT c.campus, a.activite, count(r.nom) AS students
FROM (SELECT DISTINCT campus FROM r) c CROSS JOIN (SELECT DISTINCT activite FROM r) a
LEFT JOIN r ON r.campus = c.campus AND r.activite = a.activite
GROUP BY c.campus, a.activite
"""

ROSTER_ROW_DIGESTS_SQL = """
SELECT sha256(concat_ws('|', """ + ", ".join(f"coalesce({c}, '\\N')" for c in ROSTER_COLUMNS) + """)) AS digest,
       count(*) AS copies
FROM roster GROUP BY ALL
"""

HEADCOUNTS_CSV_EXPORT_SQL = ROSTER_HEADCOUNTS_SQL
ROSTER_ETL_SQL = CLEAN_ROSTER_SQL

REPORT_SQL_QUERIES_SQL = f"""
WITH h AS ({ROSTER_HEADCOUNTS_SQL}), c AS ({CAMPUS_COORDINATES_SQL})
SELECT h.value AS campus, h.students, c.longitude, c.latitude
FROM h JOIN c ON h.value = c.campus WHERE h.dimension = 'campus'
"""
