"""Jobs over the daily country feed: the cleaned table, its filters and
profiles, snapshot versions, duplicates, revisions and data-quality rules.

Every job takes ``(spark, tables_dir)``, reads the stored tables from that
folder and returns a DataFrame. Constants ending in ``_SQL`` state the same
result in DuckDB SQL over views named after the tables; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.sql import (
    sql_bigint,
    sql_date,
    sql_double,
    sql_three_capitals,
)
from vitalstat.operators import daily as d
from vitalstat.operators import profile as prof
from vitalstat.operators import snapshots as snap
from vitalstat.sources.tables import daily_feed

# The cleaned daily table in DuckDB SQL: one row per raw row.
SILVER_DAILY_SELECT_SQL = ",\n  ".join(
    [
        "upper(trim(code, ' ')) AS country_code",
        "trim(country, ' ') AS country_name",
        "trim(continent, ' ') AS continent",
        f"{sql_date('date')} AS observation_date",
        f"{sql_bigint('population')} AS population",
        *[f"{sql_double(m)} AS {m}" for m in d.MEASURE_COLUMNS],
        f"coalesce({sql_double('new_cases')} < 0, false) AS has_negative_case_correction",
        f"coalesce({sql_double('new_deaths')} < 0, false) AS has_negative_death_correction",
    ]
)
SILVER_DAILY_SQL = f"SELECT\n  {SILVER_DAILY_SELECT_SQL}\nFROM daily_country_feed"
SILVER_DAILY_WITH_LINEAGE_SQL = (
    f"SELECT\n  {SILVER_DAILY_SELECT_SQL},\n  source_file, file_modified_at\nFROM daily_country_feed"
)
VALID_DAILY_SQL = (
    f"SELECT * FROM ({SILVER_DAILY_WITH_LINEAGE_SQL}) "
    f"WHERE {sql_three_capitals('country_code')} AND observation_date IS NOT NULL"
)


def silver_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw daily row mapped to the 26 typed columns, none dropped."""
    return d.clean_daily(daily_feed(spark, tables_dir))


def filter_country_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows whose code is exactly three capital letters."""
    return d.keep_three_capital_codes(silver_daily(spark, tables_dir))


FILTER_COUNTRY_CODE_SQL = f"SELECT * FROM ({SILVER_DAILY_SQL}) WHERE {sql_three_capitals('country_code')}"


def filter_valid_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows whose observation date parsed."""
    return d.keep_parsed_dates(silver_daily(spark, tables_dir))


FILTER_VALID_DATE_SQL = f"SELECT * FROM ({SILVER_DAILY_SQL}) WHERE observation_date IS NOT NULL"


def null_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and rate of every raw daily column, highest rate first."""
    return prof.null_rate_profile(daily_feed(spark, tables_dir))


def acceptable_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily columns with a rounded null rate of at most 0.4."""
    return prof.acceptable_columns(prof.null_rate_profile(daily_feed(spark, tables_dir)))


def duplicate_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(country_code, observation_date) keys found more than once after cleaning."""
    return prof.duplicate_grain(silver_daily(spark, tables_dir), d.KEY_COLUMNS)


DUPLICATE_GRAIN_SQL = f"""
SELECT country_code, observation_date, count(*) AS record_count
FROM ({SILVER_DAILY_SQL})
GROUP BY country_code, observation_date
HAVING count(*) > 1
"""


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned daily row counts side by side; cleaning drops nothing."""
    feed = daily_feed(spark, tables_dir)
    return prof.layer_counts(feed, d.clean_daily(feed))


LAYER_COUNTS_SQL = f"""
SELECT (SELECT count(*) FROM daily_country_feed) AS bronze_count,
       (SELECT count(*) FROM ({SILVER_DAILY_SQL})) AS silver_count
"""


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any 50 cleaned daily rows, for a quick look."""
    return prof.preview(silver_daily(spark, tables_dir), 50)


def rescued_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily rows with values that do not fit their cleaned type, the
    failing texts kept as a JSON object."""
    return d.rescued_data(daily_feed(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file, how many lines repeat another line exactly."""
    return snap.exact_duplicate_rows(daily_feed(spark, tables_dir))


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT source_file, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS repeated_rows
FROM (SELECT source_file, {", ".join(d.FEED_COLUMNS)}, count(*) AS n
      FROM daily_country_feed GROUP BY ALL)
GROUP BY source_file
"""


def snapshot_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each daily snapshot file as a numbered version, the latest marked."""
    return snap.file_versions(daily_feed(spark, tables_dir))


SNAPSHOT_VERSIONS_SQL = """
WITH files AS (
  SELECT source_file, max(file_modified_at) AS file_modified_at, count(*) AS row_count,
         count(DISTINCT (upper(trim(code, ' ')), date)) AS key_count_nonnull
  FROM daily_country_feed GROUP BY source_file
), keys AS (
  SELECT source_file, count(*) AS key_count
  FROM (SELECT DISTINCT source_file, upper(trim(code, ' ')) AS c, date FROM daily_country_feed)
  GROUP BY source_file
), numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY file_modified_at, source_file) AS INTEGER) AS version,
         f.source_file, file_modified_at, row_count, k.key_count
  FROM files f JOIN keys k USING (source_file)
)
SELECT version, source_file, file_modified_at, row_count, key_count,
       version = max(version) OVER () AS is_latest
FROM numbered
"""


def valid_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned daily rows with lineage that pass the code and date filters."""
    return d.valid_daily_rows(daily_feed(spark, tables_dir))


def resolve_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per country and day, taken from the newest file."""
    return snap.resolve_duplicates(valid_daily(spark, tables_dir))


_TIE_BREAK_SQL = ", ".join(
    ["file_modified_at DESC", "source_file DESC", "population DESC NULLS LAST"]
    + [f"{m} DESC NULLS LAST" for m in d.MEASURE_COLUMNS]
    + ["country_name DESC NULLS LAST", "continent DESC NULLS LAST"]
)

RESOLVE_DUPLICATES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, count(*) OVER (PARTITION BY country_code, observation_date) AS row_count,
         row_number() OVER (PARTITION BY country_code, observation_date ORDER BY {_TIE_BREAK_SQL}) AS rn
  FROM ({VALID_DAILY_SQL})
) WHERE rn = 1
"""


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of a country-day's counts between successive files carrying it."""
    return snap.revision_history(valid_daily(spark, tables_dir))


REVISION_HISTORY_SQL = f"""
WITH per_file AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, observation_date, source_file
                                 ORDER BY {_TIE_BREAK_SQL}) AS rn
    FROM ({VALID_DAILY_SQL})) WHERE rn = 1
), lagged AS (
  SELECT country_code, observation_date, source_file,
    lag(source_file) OVER w AS previous_source_file,
    new_cases, new_deaths, total_cases, total_deaths,
    lag(new_cases) OVER w AS p_new_cases, lag(new_deaths) OVER w AS p_new_deaths,
    lag(total_cases) OVER w AS p_total_cases, lag(total_deaths) OVER w AS p_total_deaths
  FROM per_file
  WINDOW w AS (PARTITION BY country_code, observation_date ORDER BY file_modified_at, source_file)
)
SELECT country_code, observation_date, source_file, previous_source_file,
  p_new_cases AS old_new_cases, new_cases AS new_new_cases,
  p_new_deaths AS old_new_deaths, new_deaths AS new_new_deaths
FROM lagged
WHERE previous_source_file IS NOT NULL AND (
  new_cases IS DISTINCT FROM p_new_cases OR new_deaths IS DISTINCT FROM p_new_deaths OR
  total_cases IS DISTINCT FROM p_total_cases OR total_deaths IS DISTINCT FROM p_total_deaths)
"""


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many daily rows fail each data-quality rule.

    One scan feeds a two-level aggregation: first by (country, day), where the
    per-rule counts and the valid-row count are pre-aggregated map-side, then
    over all keys, where keys held by more than one valid row add their rows
    to ``duplicate_key``.
    """
    checked = d.clean_with_rule_checks(daily_feed(spark, tables_dir))
    valid = d.is_three_capitals("country_code") & F.col("observation_date").isNotNull()
    per_key = checked.groupBy(*d.KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(valid).alias("__valid"),
        *[F.count_if(F.col(f"rule_{r}")).alias(f"__{r}") for r in d.ROW_RULES],
    )
    totals = per_key.agg(
        F.sum("__rows").alias("__total"),
        *[F.sum(f"__{r}").alias(r) for r in d.ROW_RULES],
        F.sum(F.when(F.col("__valid") > 1, F.col("__valid")).otherwise(0)).alias("duplicate_key"),
    )
    rules = [*d.ROW_RULES, "duplicate_key"]
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule"),
                F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("failed_rows"),
                F.coalesce(F.col("__total"), F.lit(0)).cast("bigint").alias("total_rows"),
            )
            for r in rules
        ]
    )
    return totals.select(F.inline(rows))


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned daily rows that fail a row rule, with the names of the rules."""
    _, quarantined = d.split_quarantine(daily_feed(spark, tables_dir))
    return quarantined


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot file, rows arriving over a week behind what earlier files
    already showed for the same country."""
    feed = daily_feed(spark, tables_dir)
    return snap.late_row_report(d.valid_daily_rows(feed), snap.numbered_files(feed))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct country-day keys per file and overall."""
    return snap.approx_distinct_keys(valid_daily(spark, tables_dir))


# Every column of the raw daily table, lineage included, for the profile.
_PROFILE_COLUMNS = [*d.FEED_COLUMNS, *d.LINEAGE_COLUMNS]

NULL_RATE_PROFILE_SQL = "WITH t AS (SELECT count(*) AS n, " + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in _PROFILE_COLUMNS
) + " FROM daily_country_feed)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS null_count, n AS total_count, "
    f"CASE WHEN n > 0 THEN round({c} / n, 4) END AS null_rate FROM t"
    for c in _PROFILE_COLUMNS
)

ACCEPTABLE_COLUMNS_SQL = (
    f"SELECT column_name FROM ({NULL_RATE_PROFILE_SQL}) "
    "WHERE null_rate <= 0.4 AND NOT contains(column_name, '_rescued_data')"
)


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw daily table, repeats included."""
    return prof.record_count(daily_feed(spark, tables_dir))


RECORD_COUNT_SQL = "SELECT count(*) AS record_count FROM daily_country_feed"


def project_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw daily column, unchanged."""
    return daily_feed(spark, tables_dir).select("*")


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every raw daily column, as one wide row."""
    return prof.null_counts(daily_feed(spark, tables_dir))


NULL_COUNTS_SQL = "SELECT " + ", ".join(f"count(*) - count({c}) AS {c}" for c in _PROFILE_COLUMNS) + " FROM daily_country_feed"


def negative_correction_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw new case and death counts with their correction flags."""
    feed = daily_feed(spark, tables_dir)
    silver = d.silver_projection()
    return feed.select(
        d.raw("code").alias("code"), d.raw("date").alias("date"),
        d.raw("new_cases").alias("new_cases"), d.raw("new_deaths").alias("new_deaths"),
        *silver[-2:],
    )


NEGATIVE_CORRECTION_FLAGS_SQL = (
    f"SELECT code, date, new_cases, new_deaths, "
    f"coalesce({sql_double('new_cases')} < 0, false) AS has_negative_case_correction, "
    f"coalesce({sql_double('new_deaths')} < 0, false) AS has_negative_death_correction FROM daily_country_feed"
)
