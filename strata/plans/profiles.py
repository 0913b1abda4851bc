"""Nested student-profile jobs.

Each profile is a nested document: region struct, attendance and mobility
arrays, and a curriculum array whose elements hold either a list of job
experiences or a list of skills.  Profiles can be exported more than once; a
student is a ``student_id`` and the copy with the highest credits stands for
it.  The nested arrays are read with higher-order functions (``filter``,
``transform``, ``flatten``, ``exists``) so no report needs to explode a profile
unless it reports one row per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parsing import format_dmy, parse_ddmmyyyy
from strata.functions.text import full_name
from strata.operators.survival import weibull_durations
from strata.plans.common import default_store
from strata.plans.quakes import check_same_rows
from strata.sources.collections import publish_reports, read_collection, write_collection
from strata.sources.tables import read_table

AS_OF = "2025-01-01"
SUCCESS_CREDITS = 300

PROFILE_REQUIRED = ["student_id", "lastname", "curriculum"]


# ---------------------------------------------------------------- building blocks

def representative_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per ``student_id``: the copy with the highest credits (NULL lowest).

    Copies tied on credits go to the most complete one (most non-null fields);
    the remaining fields break any further tie deterministically, and
    identical copies collapse.  ``max`` over a struct led by those keys picks
    the copy; the aggregate is combined map-side, so an id exported many times
    costs one row per task.
    """
    others = [c for c in profiles.columns if c not in ("student_id", "credits")]
    filled = sum((F.col(c).isNotNull().cast("int") for c in profiles.columns), F.lit(0))
    best = F.max(F.struct(F.col("credits"), filled.alias("__filled"), *[F.col(c) for c in others])).alias("__p")
    return (profiles.groupBy("student_id").agg(best)
            .select("student_id", *[F.col(f"__p.{c}").alias(c) for c in others],
                    F.col("__p.credits").alias("credits"))
            .select(*profiles.columns))


def jobs_of(curriculum: Column) -> Column:
    """All experiences of the curriculum elements that carry experiences, in order."""
    return F.flatten(F.transform(F.filter(curriculum, lambda e: e["experiences"].isNotNull()),
                                 lambda e: e["experiences"]))


def has_job_history(curriculum: Column) -> Column:
    return F.coalesce(F.exists(curriculum, lambda e: e["experiences"].isNotNull()), F.lit(False))


def skills_of(curriculum: Column) -> Column:
    """Distinct non-null skills over all skills elements, sorted ascending (empty if none)."""
    nested = F.transform(F.filter(F.coalesce(curriculum, F.array()), lambda e: e["skills"].isNotNull()),
                         lambda e: e["skills"])
    flat = F.flatten(nested)
    return F.array_sort(F.array_distinct(F.filter(flat, lambda s: s.isNotNull())))


def directory_columns(df: DataFrame) -> DataFrame:
    r = F.col("regionOfOrigin")
    return df.select("student_id", "firstname", "lastname",
                     r["name"].alias("region_name"), r["latitude"].alias("region_latitude"),
                     r["longitude"].alias("region_longitude"),
                     F.col("institutionOfOrigin").alias("institution"), "credits")


# ---------------------------------------------------------------- reports

def student_directory(students: DataFrame) -> DataFrame:
    """One row per student: names, region of origin and its coordinates, institution, credits."""
    return directory_columns(students)


def successful_students(students: DataFrame, credits: int = SUCCESS_CREDITS) -> DataFrame:
    return (directory_columns(students).where(F.col("credits") >= credits)
            .select("student_id", "firstname", "lastname", "region_name", "institution", "credits"))


def stopped_students(students: DataFrame, credits: int = SUCCESS_CREDITS) -> DataFrame:
    """Studies finished (case and surrounding space ignored) with credits below the cutoff."""
    finished = F.upper(F.trim(F.col("studies"))) == "FINISHED"
    return (students.where(finished & (F.col("credits") < credits))
            .select("student_id", full_name("firstname", "lastname").alias("student_name"),
                    F.col("regionOfOrigin.name").alias("region_name"),
                    F.col("institutionOfOrigin").alias("institution"), "credits", "studies"))


def students_by_origin(students: DataFrame) -> DataFrame:
    """Students with a complete record and a job history per region, coordinates and institution."""
    r = F.col("regionOfOrigin")
    complete = F.lit(True)
    for c in [F.col("firstname"), F.col("lastname"), F.col("birthdate"), F.col("graduated"),
              F.col("credits"), F.col("studies"), F.col("institutionOfOrigin"), r["name"],
              r["latitude"], r["longitude"]]:
        complete = complete & c.isNotNull()
    return (students.where(complete & has_job_history(F.col("curriculum")))
            .groupBy(r["name"].alias("region_name"), r["latitude"].alias("region_latitude"),
                     r["longitude"].alias("region_longitude"),
                     F.col("institutionOfOrigin").alias("institution"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("number_of_students")))


def attendance_report(students: DataFrame) -> DataFrame:
    r = F.col("regionOfOrigin")
    return students.select(
        "student_id", full_name("firstname", "lastname").alias("student_name"), "birthdate",
        r["name"].alias("region_name"), r["latitude"].alias("region_latitude"),
        r["longitude"].alias("region_longitude"), F.col("attendance").alias("attendances"),
        F.coalesce(F.size("attendance"), F.lit(0)).cast("int").alias("number_of_attendances"))


def student_ages(students: DataFrame, as_of: str = AS_OF) -> DataFrame:
    birth = parse_ddmmyyyy("birthdate", sep="-")
    return students.select(
        "student_id", full_name("firstname", "lastname").alias("student_name"),
        format_dmy(birth).alias("birthdate_new_format"),
        (F.year(F.lit(as_of).cast("date")) - F.year(birth)).cast("int").alias("age"))


def hiring_status(students: DataFrame) -> DataFrame:
    """Students with a job history: number of jobs and whether any is still open."""
    jobs = jobs_of(F.col("curriculum"))
    open_job = F.coalesce(F.exists(jobs, lambda j: j["EndDate"] == "PRESENT"), F.lit(False))
    return (students.where(has_job_history(F.col("curriculum")))
            .select("student_id", full_name("firstname", "lastname").alias("student_name"),
                    F.col("regionOfOrigin.name").alias("region_name"),
                    F.col("institutionOfOrigin").alias("institution"), "graduated",
                    F.size(jobs).cast("int").alias("n_jobs"), open_job.alias("currently_hired")))


def hiring_by_region(status: DataFrame) -> DataFrame:
    return (status.groupBy("region_name", "institution")
            .agg(F.count_if(F.col("currently_hired")).cast("bigint").alias("hired"),
                 F.count_if(~F.col("currently_hired")).cast("bigint").alias("not_hired")))


def job_rows(students: DataFrame) -> DataFrame:
    """One row per job entry (student_id, region and graduation carried along)."""
    return (students.where(has_job_history(F.col("curriculum")))
            .select("student_id", F.col("regionOfOrigin.name").alias("region_name"), "graduated",
                    F.inline(jobs_of(F.col("curriculum")))))


def recurring_employers(students: DataFrame) -> DataFrame:
    return (job_rows(students).where(F.col("business").isNotNull())
            .groupBy("business").agg(F.count(F.lit(1)).cast("bigint").alias("entries"))
            .where(F.col("entries") > 1))


def graduate_careers(students: DataFrame) -> DataFrame:
    return (job_rows(students).where(F.col("graduated") == F.lit(True))
            .select("student_id", "business", "position", F.col("startDate").alias("start_date"),
                    F.col("EndDate").alias("end_date"), F.col("contractType").alias("contract_type")))


def _open_professional(students: DataFrame) -> DataFrame:
    jobs = job_rows(students).where(F.col("graduated") == F.lit(True))
    return jobs.where((F.col("EndDate") == "PRESENT") & (F.col("contractType") == "Professional_Contract"))


def average_graduate_tenure(students: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Mean years graduates have spent in open professional contracts, rounded half up."""
    start = parse_ddmmyyyy("startDate", sep="-")
    years = F.datediff(F.lit(as_of).cast("date"), start) / F.lit(365.0)
    return (_open_professional(students).where(start.isNotNull())
            .agg(F.round(F.avg(years), 0).cast("double").alias("average_years")))


def open_contracts_by_region(students: DataFrame) -> DataFrame:
    return (_open_professional(students).groupBy("region_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("number_of_pro_contracts"))
            .where(F.col("number_of_pro_contracts") > 1))


def profile_duplicates(profiles: DataFrame, students: DataFrame) -> DataFrame:
    """Ids exported more than once: copies, distinct versions and the credits kept.

    Whole rows are compared through a digest of their JSON form (arrays and
    structs by value), so the distinct count is one more aggregate column.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in profiles.columns])), 256)
    dup = (profiles.groupBy("student_id")
           .agg(F.count(F.lit(1)).cast("bigint").alias("copies"),
                F.count_distinct(digest).cast("bigint").alias("versions"))
           .where(F.col("copies") > 1))
    return dup.join(students.select("student_id", F.col("credits").alias("kept_credits")), "student_id")


def skills_per_student(students: DataFrame) -> DataFrame:
    employers = F.filter(F.transform(jobs_of(F.coalesce(F.col("curriculum"), F.array())),
                                     lambda j: j["business"]), lambda b: b.isNotNull())
    return students.select("student_id", skills_of(F.col("curriculum")).alias("skills"),
                           employers.alias("employers"),
                           F.try_element_at(employers, F.lit(1)).alias("first_employer"))


def malformed_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles missing a required field, with the names of the missing fields."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in PROFILE_REQUIRED]))
    return profiles.select("*", missing.alias("missing_fields")).where(F.size("missing_fields") > 0)


def profile_reports(students: DataFrame) -> list[tuple[str, DataFrame]]:
    status = hiring_status(students)
    return [
        ("student_directory", student_directory(students)),
        ("successful_students", successful_students(students)),
        ("stopped_students", stopped_students(students)),
        ("students_by_origin", students_by_origin(students)),
        ("attendance_report", attendance_report(students)),
        ("student_ages", student_ages(students)),
        ("hiring_status", status),
        ("hiring_by_region", hiring_by_region(status)),
        ("recurring_employers", recurring_employers(students)),
        ("graduate_careers", graduate_careers(students)),
        ("average_graduate_tenure", average_graduate_tenure(students)),
        ("open_contracts_by_region", open_contracts_by_region(students)),
    ]


def run_profiles_etl(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Whole nested-profile job: validate, flatten, publish the directory and every report.

    Malformed profiles are written aside for inspection but still count in the
    reports.  All reports come from one persisted set of representative
    profiles.
    """
    store = store or default_store(spark, data_dir)
    profiles = read_table(spark, data_dir, "student_profiles")
    write_collection(malformed_profiles(profiles), store, "malformed_profiles")
    students = representative_profiles(profiles)
    publish_reports(profile_reports(students), store, base=students)
    return read_collection(spark, store, "student_directory")


def career_moves(students: DataFrame) -> DataFrame:
    """How often students move from one position to the next, and the mean days between the two start dates.

    Jobs are sorted and paired inside each student's array, so only finished moves are shuffled.
    """
    dated = F.transform(jobs_of(F.col("curriculum")), lambda j: F.struct(
        parse_ddmmyyyy(j["startDate"], sep="-").alias("start"), j["position"].alias("position")))
    steps = F.array_sort(F.filter(dated, lambda j: j["start"].isNotNull() & j["position"].isNotNull()))
    pairs = students.select("student_id", steps.alias("job")).select(
        "student_id", F.inline(F.arrays_zip("job", F.slice("job", 2, F.size("job")).alias("next"))))
    days = F.datediff("next.start", "job.start")
    return (pairs.where(F.col("next").isNotNull())
            .groupBy("student_id", F.col("job.position").alias("from_position"), F.col("next.position").alias("to_position"))
            .agg(F.count(F.lit(1)).alias("moves"), F.sum(days).alias("days"))
            .groupBy("from_position", "to_position")
            .agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("students"), F.sum("days").alias("days"))
            .select("from_position", "to_position", "moves", "students", (F.col("days") / F.col("moves")).alias("mean_days")))


def position_durations(students: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Median time in each position; a job that is open at ``as_of`` has lasted until then and goes on.

    Jobs without readable dates or of less than a day are left out, and so are positions that nobody has left yet.
    """
    today, start, end = F.lit(as_of).cast("date"), parse_ddmmyyyy("startDate", sep="-"), parse_ddmmyyyy("EndDate", sep="-")
    going_on = (F.col("EndDate") == "PRESENT") | (end > today)
    jobs = job_rows(students).where("position IS NOT NULL").select(
        "position", F.datediff(F.when(going_on, today).otherwise(end), start).alias("days"), (~going_on).alias("left"))
    return weibull_durations(jobs, "position", "days", "left").select(
        "position", F.col("rows").alias("jobs"), "ended", F.col("median").alias("median_days"), "shape")


def student_members(students: DataFrame) -> DataFrame:
    """The members of a student's document, in order."""
    curriculum = F.coalesce(F.col("curriculum"), F.array())
    return students.select("student_id", "firstname", "lastname", F.col("regionOfOrigin.name").alias("region"),
                           F.col("institutionOfOrigin").alias("institution"), "credits", "graduated",
                           skills_of(curriculum).alias("skills"), jobs_of(curriculum).alias("jobs"))


def publish_student_documents(students: DataFrame, store: str) -> DataFrame:
    """Write one JSON document per student and line, in place of the earlier export, and return what is read back.

    Raises if any value read back differs from the one written.
    """
    members = student_members(students)
    document = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    path = write_collection(members.select(document.alias("value")), store, "student_documents", fmt="text")
    written = students.sparkSession.read.text(path)
    parsed = written.select("value", F.from_json("value", members.schema).alias("m"))
    check_same_rows(members, {"export": parsed.select("m.*")})
    return parsed.select("m.student_id", F.col("value").alias("document"))


# ---------------------------------------------------------------- entry points over a data folder

def load_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return representative_profiles(read_table(spark, data_dir, "student_profiles"))


def student_directory_job(spark, data_dir):
    return student_directory(load_students(spark, data_dir))


def successful_students_job(spark, data_dir):
    return successful_students(load_students(spark, data_dir))


def stopped_students_job(spark, data_dir):
    return stopped_students(load_students(spark, data_dir))


def students_by_origin_job(spark, data_dir):
    return students_by_origin(load_students(spark, data_dir))


def attendance_report_job(spark, data_dir):
    return attendance_report(load_students(spark, data_dir))


def student_ages_job(spark, data_dir):
    return student_ages(load_students(spark, data_dir))


def hiring_status_job(spark, data_dir):
    return hiring_status(load_students(spark, data_dir))


def hiring_by_region_job(spark, data_dir):
    return hiring_by_region(hiring_status(load_students(spark, data_dir)))


def recurring_employers_job(spark, data_dir):
    return recurring_employers(load_students(spark, data_dir))


def graduate_careers_job(spark, data_dir):
    return graduate_careers(load_students(spark, data_dir))


def average_graduate_tenure_job(spark, data_dir):
    return average_graduate_tenure(load_students(spark, data_dir))


def open_contracts_by_region_job(spark, data_dir):
    return open_contracts_by_region(load_students(spark, data_dir))


def profile_duplicates_job(spark, data_dir):
    profiles = read_table(spark, data_dir, "student_profiles")
    return profile_duplicates(profiles, representative_profiles(profiles))


def skills_per_student_job(spark, data_dir):
    return skills_per_student(load_students(spark, data_dir))


def student_profiles_etl_job(spark, data_dir):
    return run_profiles_etl(spark, data_dir)


def position_durations_job(spark, data_dir):
    return position_durations(load_students(spark, data_dir))


def career_moves_job(spark, data_dir):
    return career_moves(load_students(spark, data_dir))


def student_documents_job(spark, data_dir):
    return publish_student_documents(load_students(spark, data_dir), default_store(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

STUDENTS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY credits DESC NULLS LAST,
      (firstname IS NOT NULL)::INT + (lastname IS NOT NULL)::INT + (birthdate IS NOT NULL)::INT
      + (regionOfOrigin IS NOT NULL)::INT + (institutionOfOrigin IS NOT NULL)::INT + (mobility IS NOT NULL)::INT
      + (attendance IS NOT NULL)::INT + (graduated IS NOT NULL)::INT + (studies IS NOT NULL)::INT
      + (curriculum IS NOT NULL)::INT DESC) AS __r
  FROM student_profiles) WHERE __r = 1
"""

STUDENT_DIRECTORY_SQL = f"""
SELECT student_id, firstname, lastname, regionOfOrigin.name AS region_name,
       regionOfOrigin.latitude AS region_latitude, regionOfOrigin.longitude AS region_longitude,
       institutionOfOrigin AS institution, credits
FROM ({STUDENTS_SQL}) s
"""

SUCCESSFUL_STUDENTS_SQL = f"""
SELECT student_id, firstname, lastname, regionOfOrigin.name AS region_name, institutionOfOrigin AS institution, credits
FROM ({STUDENTS_SQL}) s WHERE credits >= 300
"""

STOPPED_STUDENTS_SQL = f"""
SELECT student_id, firstname || ' ' || lastname AS student_name, regionOfOrigin.name AS region_name,
       institutionOfOrigin AS institution, credits, studies
FROM ({STUDENTS_SQL}) s WHERE upper(trim(studies)) = 'FINISHED' AND credits < 300
"""

_HAS_JOBS = "coalesce(len(list_filter(curriculum, lambda e: e.experiences IS NOT NULL)) > 0, false)"

STUDENTS_BY_ORIGIN_SQL = f"""
SELECT regionOfOrigin.name AS region_name, regionOfOrigin.latitude AS region_latitude,
       regionOfOrigin.longitude AS region_longitude, institutionOfOrigin AS institution,
       count(*) AS number_of_students
FROM ({STUDENTS_SQL}) s
WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND birthdate IS NOT NULL AND graduated IS NOT NULL
  AND credits IS NOT NULL AND studies IS NOT NULL AND institutionOfOrigin IS NOT NULL
  AND regionOfOrigin.name IS NOT NULL AND regionOfOrigin.latitude IS NOT NULL
  AND regionOfOrigin.longitude IS NOT NULL AND {_HAS_JOBS}
GROUP BY ALL
"""

ATTENDANCE_REPORT_SQL = f"""
SELECT student_id, firstname || ' ' || lastname AS student_name, birthdate, regionOfOrigin.name AS region_name,
       regionOfOrigin.latitude AS region_latitude, regionOfOrigin.longitude AS region_longitude,
       attendance AS attendances, CAST(coalesce(len(attendance), 0) AS INTEGER) AS number_of_attendances
FROM ({STUDENTS_SQL}) s
"""

STUDENT_AGES_SQL = f"""
SELECT student_id, firstname || ' ' || lastname AS student_name,
       strftime(d, '%d/%m/%Y') AS birthdate_new_format, CAST(2025 - year(d) AS INTEGER) AS age
FROM (SELECT *, CASE WHEN regexp_full_match(birthdate, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                     THEN try_strptime(birthdate, '%d-%m-%Y') END AS d FROM ({STUDENTS_SQL}) s0) s
"""

_JOBS = "flatten(list_transform(list_filter(curriculum, lambda e: e.experiences IS NOT NULL), lambda e: e.experiences))"

HIRING_STATUS_SQL = f"""
SELECT student_id, firstname || ' ' || lastname AS student_name, regionOfOrigin.name AS region_name,
       institutionOfOrigin AS institution, graduated, CAST(len({_JOBS}) AS INTEGER) AS n_jobs,
       coalesce(len(list_filter({_JOBS}, lambda j: j.EndDate = 'PRESENT')) > 0, false) AS currently_hired
FROM ({STUDENTS_SQL}) s WHERE {_HAS_JOBS}
"""

HIRING_BY_REGION_SQL = f"""
SELECT region_name, institution, count(*) FILTER (WHERE currently_hired) AS hired,
       count(*) FILTER (WHERE NOT currently_hired) AS not_hired
FROM ({HIRING_STATUS_SQL}) h GROUP BY region_name, institution
"""

JOB_ROWS_SQL = f"""
SELECT student_id, regionOfOrigin.name AS region_name, graduated, unnest({_JOBS}, recursive := true)
FROM ({STUDENTS_SQL}) s WHERE {_HAS_JOBS}
"""

RECURRING_EMPLOYERS_SQL = f"""
SELECT business, count(*) AS entries FROM ({JOB_ROWS_SQL}) j WHERE business IS NOT NULL
GROUP BY business HAVING count(*) > 1
"""

GRADUATE_CAREERS_SQL = f"""
SELECT student_id, business, position, startDate AS start_date, EndDate AS end_date, contractType AS contract_type
FROM ({JOB_ROWS_SQL}) j WHERE graduated
"""

AVERAGE_GRADUATE_TENURE_SQL = f"""
SELECT CAST(round(avg(date_diff('day', d, DATE '2025-01-01') / 365.0)) AS DOUBLE) AS average_years
FROM (SELECT CASE WHEN regexp_full_match(startDate, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                  THEN CAST(try_strptime(startDate, '%d-%m-%Y') AS DATE) END AS d
      FROM ({JOB_ROWS_SQL}) j
      WHERE graduated AND EndDate = 'PRESENT' AND contractType = 'Professional_Contract') t
WHERE d IS NOT NULL
"""

OPEN_CONTRACTS_BY_REGION_SQL = f"""
SELECT region_name, count(*) AS number_of_pro_contracts FROM ({JOB_ROWS_SQL}) j
WHERE graduated AND EndDate = 'PRESENT' AND contractType = 'Professional_Contract'
GROUP BY region_name HAVING count(*) > 1
"""

SKILLS_PER_STUDENT_SQL = f"""
SELECT student_id,
       coalesce(list_sort(list_distinct(list_filter(flatten(list_transform(
           list_filter(curriculum, lambda e: e.skills IS NOT NULL), lambda e: e.skills)), lambda x: x IS NOT NULL))), []) AS skills,
       coalesce(list_filter(list_transform({_JOBS}, lambda j: j.business), lambda b: b IS NOT NULL), []) AS employers,
       list_filter(list_transform({_JOBS}, lambda j: j.business), lambda b: b IS NOT NULL)[1] AS first_employer
FROM ({STUDENTS_SQL}) s
"""

STUDENT_PROFILES_ETL_SQL = STUDENT_DIRECTORY_SQL

PROFILE_DUPLICATES_SQL = f"""
WITH c AS (SELECT student_id, count(*) AS copies FROM student_profiles GROUP BY student_id HAVING count(*) > 1),
     v AS (SELECT student_id, count(*) AS versions FROM (SELECT DISTINCT * FROM student_profiles) GROUP BY student_id)
SELECT c.student_id, c.copies, v.versions, s.credits AS kept_credits
FROM c JOIN v ON c.student_id = v.student_id JOIN ({STUDENTS_SQL}) s ON s.student_id = c.student_id
"""

CAREER_MOVES_SQL = f"""
WITH j AS (SELECT student_id, position, CASE WHEN regexp_full_match(startDate, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                  THEN CAST(try_strptime(startDate, '%d-%m-%Y') AS DATE) END AS d FROM ({JOB_ROWS_SQL}) r),
     m AS (SELECT student_id, position AS a, d, lead(position) OVER w AS b, lead(d) OVER w AS e
           FROM j WHERE d IS NOT NULL AND position IS NOT NULL WINDOW w AS (PARTITION BY student_id ORDER BY d, position))
SELECT a AS from_position, b AS to_position, count(*) AS moves, count(DISTINCT student_id) AS students,
       avg(date_diff('day', d, e)) AS mean_days
FROM m WHERE b IS NOT NULL GROUP BY a, b
"""
