"""Jobs for the analysis layer: outcomes from the deduplicated daily table,
typed and merged annual indicators, the country dimension, the gold country
table and the statistics built on it.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame. Shared
intermediate results are built by the small helper functions at the top.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstat.functions.sql import sql_double, sql_int
from vitalstat.operators import analysis as an
from vitalstat.operators import clusters as cl
from vitalstat.operators import forecast as fc
from vitalstat.operators import indicators as ind
from vitalstat.operators import names as nm
from vitalstat.operators import series as se
from vitalstat.operators import snapshots as snap
from vitalstat.operators import vintages as vt
from vitalstat.operators import waves as wv
from vitalstat.operators.daily import valid_daily_rows
from vitalstat.plans.daily import RESOLVE_DUPLICATES_SQL, VALID_DAILY_SQL
from vitalstat.sources import tables as tb


# Shared building blocks ----------------------------------------------------

def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_daily_rows(tb.daily_feed(spark, tables_dir))


def _dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.resolve_duplicates(_valid(spark, tables_dir))


def _silver_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.silver_gdp(tb.gdp_feed(spark, tables_dir))


def _silver_health(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ind.silver_health(tb.health_feed(spark, tables_dir), keep=keep)


def _upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.newest_indicator_values(_silver_health(spark, tables_dir, keep=("file_modified_at",)))


def _dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.country_dimension(
        _valid(spark, tables_dir), _silver_health(spark, tables_dir),
        _silver_gdp(spark, tables_dir), tb.country_metadata(spark, tables_dir),
    )


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    aligned = an.align_annual(an.indicator_values(_upserted(spark, tables_dir), _silver_gdp(spark, tables_dir)))
    outcome = se.mortality_outcome(_dedup(spark, tables_dir))
    return an.gold_country(_dimension(spark, tables_dir), outcome, aligned)


# Daily outcomes --------------------------------------------------------------

def mortality_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths and cases per million per country, 2020 through 2022."""
    return se.mortality_outcome(_dedup(spark, tables_dir))


def top_mortality_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten countries with the most deaths per million."""
    return se.top_by(mortality_outcome(spark, tables_dir), "deaths_per_million", "country_code", 10)


def monthly_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cases and deaths per country."""
    return se.monthly_country_totals(_dedup(spark, tables_dir))


def peak_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's peak day of smoothed cases and deaths."""
    return se.peak_wave(_dedup(spark, tables_dir))


def smoothed_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-days whose supplied 7-day mean disagrees with the daily counts."""
    return se.smoothed_consistency_check(_dedup(spark, tables_dir))


def cumulative_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-days whose running total does not move by the day's count."""
    return se.cumulative_consistency_check(_dedup(spark, tables_dir))


def per_million_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, rows whose per-million values disagree with the counts."""
    return se.per_million_consistency_check(_valid(spark, tables_dir))


def correction_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative reporting corrections per country and measure."""
    return se.correction_events(_dedup(spark, tables_dir))


def date_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, missing days and longest gap of each country's series."""
    return se.date_gap_report(_dedup(spark, tables_dir))


def case_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-week forecast of each country's smoothed daily cases."""
    return fc.case_forecast(snap.resolve_duplicates(valid_daily_rows(tb.all_daily(spark, tables_dir))))


def case_fatality_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deadly each country's successive waves were."""
    return wv.case_fatality_by_wave(snap.resolve_duplicates(valid_daily_rows(tb.daily_updates(spark, tables_dir))))


def case_to_death_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By how many days each country's deaths trail its cases."""
    return wv.case_to_death_lag(snap.resolve_duplicates(valid_daily_rows(tb.daily_updates(spark, tables_dir))))


def reporting_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete daily case counts are, by the time since their day."""
    return vt.reporting_completeness(valid_daily_rows(tb.all_daily(spark, tables_dir)))


def mortality_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's mortality outcome as it stood at the end of every month."""
    feed = tb.all_daily(spark, tables_dir)
    return vt.mortality_vintages(valid_daily_rows(feed), feed)


def corrected_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts with negative corrections worked back into earlier days."""
    return vt.corrected_daily_counts(snap.resolve_duplicates(valid_daily_rows(tb.all_daily(spark, tables_dir))))


def capacity_adjusted_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mortality within income groups, after allowing for age and hospital beds."""
    return an.capacity_adjusted_mortality(_gold(spark, tables_dir), _dedup(spark, tables_dir))


def country_year_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mortality, economy and health capacity per country and year, 2020 to 2024."""
    yearly = se.mortality_outcome(
        _dedup(spark, tables_dir).withColumn("year", F.year("observation_date")), dt.date(2020, 1, 1), dt.date(2024, 12, 31), by=("year",))
    return an.country_year_panel(
        yearly, align_annual(spark, tables_dir), _dimension(spark, tables_dir), code_crosswalk(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes whose country names vary, and whether only by Unicode form."""
    return nm.name_variants(_valid(spark, tables_dir))


# Indicators -------------------------------------------------------------------

def silver_gdp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed output per person, one row per country, indicator and year."""
    return _silver_gdp(spark, tables_dir)


def gdp_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year real growth of output per person."""
    return ind.gdp_growth(_silver_gdp(spark, tables_dir))


def gdp_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes of each output-per-person value between release files."""
    return ind.gdp_revision_history(tb.gdp_feed(spark, tables_dir))


def gdp_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per rule over rows and cells of the wide economy feed."""
    return ind.gdp_quality_rules(tb.gdp_feed(spark, tables_dir), tb.country_metadata(spark, tables_dir))


def silver_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four health indicator feeds typed into one long table."""
    return _silver_health(spark, tables_dir)


def indicator_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest value per indicator, country, year and sector."""
    return _upserted(spark, tables_dir)


def latest_indicator_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent value of each health indicator per country and sector."""
    return ind.latest_indicator_value(_upserted(spark, tables_dir))


def latest_flag_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series whose latest-year flag does not mark exactly the latest year."""
    return ind.latest_flag_check(_upserted(spark, tables_dir))


def indicator_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health indicator series with inner missing years interpolated."""
    return ind.indicator_gap_fill(_upserted(spark, tables_dir))


def indicator_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest indicator values far outside their indicator's usual range."""
    return ind.indicator_outliers(ind.latest_indicator_value(_upserted(spark, tables_dir)))


def health_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failures per rule over the typed health rows."""
    return ind.health_quality_rules(_silver_health(spark, tables_dir))


# Countries and cross-source analysis ----------------------------------------

def country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per country code across all sources."""
    return _dimension(spark, tables_dir)


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries with data per source and year, and those absent from the daily feed."""
    return an.coverage_report(_valid(spark, tables_dir), _silver_gdp(spark, tables_dir), _silver_health(spark, tables_dir))


def data_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, last arrival and latest data per source."""
    daily = tb.daily_feed(spark, tables_dir)
    gdp = tb.gdp_feed(spark, tables_dir)
    health = tb.health_feed(spark, tables_dir)
    return an.data_freshness(
        daily, valid_daily_rows(daily), gdp, ind.silver_gdp(gdp), health, ind.silver_health(health)
    )


def code_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Economy-feed codes missing from the daily feed, matched by name."""
    valid = _valid(spark, tables_dir)
    candidates = an.crosswalk_candidates(_silver_gdp(spark, tables_dir), valid)
    return nm.code_crosswalk(candidates, valid)


def align_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest indicator value at or before each analysis year."""
    return an.align_annual(an.indicator_values(_upserted(spark, tables_dir), _silver_gdp(spark, tables_dir)))


def gold_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: mortality outcome with economy and health capacity."""
    return _gold(spark, tables_dir)


def outcome_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mortality by quartile band of output per person."""
    return an.outcome_by_band(_gold(spark, tables_dir))


def income_group_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mortality and output per person by income group."""
    return an.income_group_outcomes(_gold(spark, tables_dir))


def correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of mortality with each economy and capacity indicator."""
    return an.correlations(_gold(spark, tables_dir))


def outcome_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fit of mortality on output per person and beds."""
    return an.outcome_regression(_gold(spark, tables_dir))


def country_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four country clusters by economy, capacity and mortality."""
    return cl.country_clusters(_gold(spark, tables_dir))


def continent_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cases and deaths per continent with a world row."""
    return an.continent_daily_rollup(_dedup(spark, tables_dir), _dimension(spark, tables_dir))


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of daily cases per million per continent."""
    return an.approx_quantiles(_dedup(spark, tables_dir), _dimension(spark, tables_dir))


# Reference SQL (DuckDB) for jobs whose result the SQL can state ----------


_NUMBER = "({c} IS NOT NULL AND NOT isnan({c}))"


def _num(c: str) -> str:
    return _NUMBER.format(c=c)


MORTALITY_OUTCOME_SQL = f"""
WITH p AS (SELECT * FROM ({RESOLVE_DUPLICATES_SQL})
           WHERE observation_date BETWEEN DATE '2020-01-01' AND DATE '2022-12-31'),
agg AS (
  SELECT country_code,
    coalesce(sum(new_deaths) FILTER (WHERE {_num('new_deaths')}), 0) AS deaths,
    coalesce(sum(new_cases) FILTER (WHERE {_num('new_cases')}), 0) AS cases,
    arg_max(population, observation_date) FILTER (WHERE population IS NOT NULL) AS population,
    count(*) FILTER (WHERE {_num('new_deaths')}) AS days_reported
  FROM p GROUP BY country_code)
SELECT country_code, deaths, cases, population,
  CASE WHEN population > 0 THEN deaths * 1000000 / population END AS deaths_per_million,
  CASE WHEN population > 0 THEN cases * 1000000 / population END AS cases_per_million,
  days_reported
FROM agg
"""

TOP_MORTALITY_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY deaths_per_million DESC, country_code) AS INTEGER) AS rank,
       country_code, deaths_per_million
FROM ({MORTALITY_OUTCOME_SQL}) WHERE {_num('deaths_per_million')}
ORDER BY deaths_per_million DESC, country_code LIMIT 10
"""

MONTHLY_COUNTRY_TOTALS_SQL = f"""
SELECT country_code, CAST(date_trunc('month', observation_date) AS DATE) AS month,
  coalesce(sum(new_cases) FILTER (WHERE {_num('new_cases')}), 0) AS new_cases,
  coalesce(sum(new_deaths) FILTER (WHERE {_num('new_deaths')}), 0) AS new_deaths,
  count(*) AS days_reported,
  arg_max(total_deaths, observation_date) FILTER (WHERE {_num('total_deaths')}) AS month_end_total_deaths
FROM ({RESOLVE_DUPLICATES_SQL}) GROUP BY ALL
"""

PEAK_WAVE_SQL = f"""
WITH d AS (SELECT * FROM ({RESOLVE_DUPLICATES_SQL})),
c AS (SELECT country_code, observation_date AS peak_cases_date, new_cases_smoothed AS peak_cases_smoothed FROM (
        SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY new_cases_smoothed DESC, observation_date) AS rn
        FROM d WHERE {_num('new_cases_smoothed')}) WHERE rn = 1),
x AS (SELECT country_code, observation_date AS peak_deaths_date, new_deaths_smoothed AS peak_deaths_smoothed FROM (
        SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY new_deaths_smoothed DESC, observation_date) AS rn
        FROM d WHERE {_num('new_deaths_smoothed')}) WHERE rn = 1)
SELECT coalesce(c.country_code, x.country_code) AS country_code, peak_cases_date, peak_cases_smoothed,
       peak_deaths_date, peak_deaths_smoothed
FROM c FULL OUTER JOIN x ON c.country_code = x.country_code
"""

CORRECTION_EVENTS_SQL = f"""
WITH d AS (SELECT * FROM ({RESOLVE_DUPLICATES_SQL})),
l AS (SELECT country_code, observation_date, 'cases' AS measure, new_cases AS v FROM d
      UNION ALL SELECT country_code, observation_date, 'deaths', new_deaths FROM d)
SELECT country_code, measure, count(*) AS correction_days, sum(abs(v)) AS corrected_total,
       min(observation_date) AS first_date, max(observation_date) AS last_date
FROM l WHERE v < 0 GROUP BY ALL
"""

DATE_GAP_REPORT_SQL = f"""
WITH g AS (SELECT country_code, observation_date,
             date_diff('day', lag(observation_date) OVER (PARTITION BY country_code ORDER BY observation_date),
                       observation_date) - 1 AS gap
           FROM ({RESOLVE_DUPLICATES_SQL}))
SELECT country_code, min(observation_date) AS first_date, max(observation_date) AS last_date,
  count(DISTINCT observation_date) AS days_present,
  date_diff('day', min(observation_date), max(observation_date)) + 1 - count(DISTINCT observation_date) AS days_missing,
  coalesce(max(gap), 0) AS longest_gap_days
FROM g GROUP BY country_code
"""

_GDP_CELLS = " UNION ALL ".join(
    f"SELECT country_code, country_name, indicator_code, indicator_name, source_file, {y[1:]} AS year, {y} AS text FROM newest"
    for y in ind.YEAR_COLUMNS
)

SILVER_GDP_SQL = f"""
WITH newest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, indicator_code
                                 ORDER BY file_modified_at DESC, source_file DESC) AS rn
    FROM gdp_wide_feed) WHERE rn = 1),
cells AS ({_GDP_CELLS})
SELECT * FROM (
  SELECT upper(trim(country_code, ' ')) AS country_code, trim(country_name, ' ') AS country_name,
    indicator_code, indicator_name, CAST(year AS INTEGER) AS year,
    {sql_double("replace(text, ',', '')")} AS value,
    starts_with(upper(trim(country_code, ' ')), 'ZZ_') AS is_aggregate, source_file
  FROM cells) WHERE value IS NOT NULL
"""

GDP_GROWTH_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_GDP_SQL}) WHERE indicator_code = 'ECO.OUT.PCAP.KD' AND NOT is_aggregate),
l AS (SELECT country_code, year, value,
        lag(year) OVER (PARTITION BY country_code ORDER BY year) AS py,
        lag(value) OVER (PARTITION BY country_code ORDER BY year) AS pv FROM s)
SELECT country_code, year, (value / pv - 1) * 100 AS growth_pct FROM l WHERE py = year - 1 AND pv <> 0
"""

SILVER_HEALTH_SQL = f"""
SELECT indicator_code, indicator AS indicator_name, value_type,
  upper(trim(spatial_dim_value_code, ' ')) AS country_code, trim(location, ' ') AS country_name,
  parent_location_code, {sql_int('period')} AS year,
  CASE lower(is_latest_year) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_latest_year,
  dim1_type, dim1, {sql_double('fact_value_numeric')} AS value, value AS display_value,
  fact_comments AS comments, try_cast(date_modified AS TIMESTAMPTZ) AS date_modified, source_file
FROM health_indicator_feed
"""

INDICATOR_UPSERT_SQL = f"""
WITH s AS (SELECT *, {sql_int('period')} AS year_, {sql_double('fact_value_numeric')} AS value_,
                  try_cast(date_modified AS TIMESTAMPTZ) AS modified_,
                  CASE lower(is_latest_year) WHEN 'true' THEN true WHEN 'false' THEN false END AS latest_
           FROM health_indicator_feed)
SELECT indicator_code, country_code, year, dim1, value, date_modified, source_file, is_latest_year FROM (
  SELECT indicator_code, upper(trim(spatial_dim_value_code, ' ')) AS country_code, year_ AS year, dim1,
    value_ AS value, modified_ AS date_modified, source_file, latest_ AS is_latest_year,
    row_number() OVER (PARTITION BY indicator_code, upper(trim(spatial_dim_value_code, ' ')), year_, dim1
      ORDER BY modified_ DESC NULLS LAST, file_modified_at DESC, source_file DESC, value_ DESC NULLS LAST,
               latest_ DESC NULLS LAST) AS rn
  FROM s WHERE year_ IS NOT NULL) WHERE rn = 1
"""

LATEST_INDICATOR_VALUE_SQL = f"""
SELECT indicator_code, country_code, dim1, max(year) AS year, arg_max(value, year) AS value
FROM ({INDICATOR_UPSERT_SQL}) WHERE value IS NOT NULL GROUP BY ALL
"""

LATEST_FLAG_CHECK_SQL = f"""
SELECT * FROM (
  SELECT indicator_code, country_code, dim1, max(year) AS latest_year,
    coalesce(list_sort(list_distinct(list(year) FILTER (WHERE is_latest_year))), []) AS flagged_years
  FROM ({INDICATOR_UPSERT_SQL}) GROUP BY ALL)
WHERE flagged_years IS DISTINCT FROM [latest_year]
"""

PER_MILLION_CONSISTENCY_CHECK_SQL = f"""
SELECT country_code, count(*) AS rows_checked,
  count(*) FILTER (WHERE
    {" OR ".join(
        f"(coalesce({n} IS NOT NULL AND NOT isnan({n}) AND {r} IS NOT NULL AND NOT isnan({r}) AND "
        f"abs({n} * 1000000 / population - {r}) > 0.0005 + 1e-9 * abs({n} * 1000000 / population), false))"
        for n, r in [("new_cases", "new_cases_per_million"), ("total_cases", "total_cases_per_million"),
                     ("new_deaths", "new_deaths_per_million"), ("total_deaths", "total_deaths_per_million")]
    )}) AS rows_mismatched
FROM ({VALID_DAILY_SQL})
WHERE population > 0
GROUP BY country_code
"""
