"""Per-country analyses of the deduplicated daily series.

Input rows hold one row per (country, day), so a country contributes at most
one row per calendar day. Aggregations are grouped with partial aggregation;
the few window functions partition by country and so see at most one row per
day of the series, a bound set by the calendar rather than by data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstat.functions.parse import is_number, number_or_null


def _sum_numbers(c: str) -> F.Column:
    """Sum of values that are neither null nor NaN; 0 when there are none."""
    return F.coalesce(F.sum(number_or_null(F.col(c))), F.lit(0.0))


def mortality_outcome(
    daily: DataFrame,
    period_start: dt.date = dt.date(2020, 1, 1),
    period_end: dt.date = dt.date(2022, 12, 31),
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Deaths and cases per million per country over an inclusive period, and per
    value of the columns ``by`` if any.

    ``population`` is that of the latest period row with a population;
    the per-million rates are null unless it is above zero.
    """
    in_period = daily.filter(F.col("observation_date").between(F.lit(period_start), F.lit(period_end)))
    per_country = in_period.groupBy(*by, "country_code").agg(
        _sum_numbers("new_deaths").alias("deaths"),
        _sum_numbers("new_cases").alias("cases"),
        F.max_by(
            "population", F.when(F.col("population").isNotNull(), F.col("observation_date"))
        ).alias("population"),
        F.count_if(is_number("new_deaths")).alias("days_reported"),
    )
    positive = F.col("population") > 0
    return per_country.select(
        *by, "country_code", "deaths", "cases", "population",
        F.when(positive, F.col("deaths") * 1_000_000 / F.col("population")).alias("deaths_per_million"),
        F.when(positive, F.col("cases") * 1_000_000 / F.col("population")).alias("cases_per_million"),
        "days_reported",
    )


def top_by(df: DataFrame, value: str, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``value`` (ties by ``key``) with a
    1-based ``rank``. ``orderBy(...).limit(n)`` runs as a per-partition top-n
    followed by one small merge, so no full sort happens."""
    top = df.filter(is_number(value)).orderBy(F.desc(value), F.asc(key)).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))).cast("int").alias("rank"),
        key, value,
    )


def monthly_country_totals(daily: DataFrame) -> DataFrame:
    """Monthly sums of new cases and deaths per country, the number of days
    reported and the last total deaths reported in the month."""
    total_ok = is_number("total_deaths")
    return daily.groupBy("country_code", F.trunc("observation_date", "month").alias("month")).agg(
        _sum_numbers("new_cases").alias("new_cases"),
        _sum_numbers("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("days_reported"),
        F.max_by("total_deaths", F.when(total_ok, F.col("observation_date"))).alias(
            "month_end_total_deaths"
        ),
    )


def _peak(value: str) -> F.Column:
    """(value, date) of the greatest valid value, ties to the earliest date:
    the minimum of (-value, date) over rows with a valid value."""
    return F.min(
        F.when(is_number(value), F.struct((-F.col(value)).alias("neg"), F.col("observation_date").alias("d")))
    )


def peak_wave(daily: DataFrame) -> DataFrame:
    """Each country's peak day of smoothed cases and of smoothed deaths."""
    peaks = daily.groupBy("country_code").agg(
        _peak("new_cases_smoothed").alias("__c"), _peak("new_deaths_smoothed").alias("__d")
    )
    return peaks.filter(F.col("__c").isNotNull() | F.col("__d").isNotNull()).select(
        "country_code",
        F.col("__c.d").alias("peak_cases_date"),
        (-F.col("__c.neg")).alias("peak_cases_smoothed"),
        F.col("__d.d").alias("peak_deaths_date"),
        (-F.col("__d.neg")).alias("peak_deaths_smoothed"),
    )


def _day_number() -> F.Column:
    return F.unix_date(F.col("observation_date"))


def smoothed_consistency_check(daily: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Country-days whose supplied 7-day smoothed cases differ by more than
    ``tolerance`` from the mean of the seven stored daily counts ending that
    day. A day is checked only when all seven days have a valid count."""
    week = Window.partitionBy("country_code").orderBy(_day_number()).rangeBetween(-6, 0)
    valid_cases = F.when(is_number("new_cases"), F.col("new_cases"))
    recomputed = daily.select(
        "country_code", "observation_date",
        F.col("new_cases_smoothed").alias("reported"),
        F.count(valid_cases).over(week).alias("__days"),
        F.sum(valid_cases).over(week).alias("__sum"),
    ).filter((F.col("__days") == 7) & is_number("reported"))
    return recomputed.select(
        "country_code", "observation_date", "reported", (F.col("__sum") / 7).alias("recomputed")
    ).filter(F.abs(F.col("reported") - F.col("recomputed")) > tolerance)


def cumulative_consistency_check(daily: DataFrame) -> DataFrame:
    """Country-days where the change of a running total since the previous
    day differs from the day's new count, for cases and for deaths."""
    w = Window.partitionBy("country_code").orderBy("observation_date")
    prev_day = F.lag("observation_date").over(w)
    staged = daily.select(
        "country_code", "observation_date",
        (F.date_diff(F.col("observation_date"), prev_day) == 1).alias("__consecutive"),
        F.col("new_cases"), F.col("total_cases"), F.lag("total_cases").over(w).alias("__prev_cases"),
        F.col("new_deaths"), F.col("total_deaths"), F.lag("total_deaths").over(w).alias("__prev_deaths"),
    ).filter(F.coalesce(F.col("__consecutive"), F.lit(False)))
    measures = F.inline(
        F.array(
            F.struct(F.lit("cases").alias("measure"), F.col("new_cases").alias("new_value"),
                     F.col("total_cases").alias("__t"), F.col("__prev_cases").alias("__p")),
            F.struct(F.lit("deaths").alias("measure"), F.col("new_deaths").alias("new_value"),
                     F.col("total_deaths").alias("__t"), F.col("__prev_deaths").alias("__p")),
        )
    )
    long = staged.select("country_code", "observation_date", measures)
    checkable = is_number("new_value") & is_number("__t") & is_number("__p")
    return long.filter(checkable).select(
        "country_code", "observation_date", "measure", "new_value",
        (F.col("__t") - F.col("__p")).alias("total_change"),
    ).filter(F.col("total_change") != F.col("new_value"))


def correction_events(daily: DataFrame) -> DataFrame:
    """Negative reporting corrections per country and measure: how many days,
    how much was taken back in total, and the first and last such day."""
    measures = F.inline(
        F.array(
            F.struct(F.lit("cases").alias("measure"), F.col("new_cases").alias("__v")),
            F.struct(F.lit("deaths").alias("measure"), F.col("new_deaths").alias("__v")),
        )
    )
    long = daily.select("country_code", "observation_date", measures).filter(F.col("__v") < 0)
    return long.groupBy("country_code", "measure").agg(
        F.count(F.lit(1)).alias("correction_days"),
        F.sum(F.abs("__v")).alias("corrected_total"),
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
    )


def date_gap_report(daily: DataFrame) -> DataFrame:
    """Per country: first and last day, days present, days missing in between
    and the longest run of consecutive missing days."""
    w = Window.partitionBy("country_code").orderBy("observation_date")
    gaps = daily.select(
        "country_code", "observation_date",
        (F.date_diff(F.col("observation_date"), F.lag("observation_date").over(w)) - 1).alias("__gap"),
    )
    per_country = gaps.groupBy("country_code").agg(
        F.min("observation_date").alias("first_date"),
        F.max("observation_date").alias("last_date"),
        F.count_distinct("observation_date").alias("days_present"),
        F.coalesce(F.max("__gap"), F.lit(0)).cast("bigint").alias("longest_gap_days"),
    )
    return per_country.select(
        "country_code", "first_date", "last_date", "days_present",
        (F.date_diff("last_date", "first_date") + 1 - F.col("days_present")).cast("bigint").alias("days_missing"),
        "longest_gap_days",
    )


def per_million_consistency_check(valid: DataFrame, abs_tol: float = 0.0005, rel_tol: float = 1e-9) -> DataFrame:
    """Per country, rows whose supplied per-million values disagree with
    count * 1e6 / population (checked only where population is above zero)."""
    pairs = [
        ("new_cases", "new_cases_per_million"),
        ("total_cases", "total_cases_per_million"),
        ("new_deaths", "new_deaths_per_million"),
        ("total_deaths", "total_deaths_per_million"),
    ]
    mismatch = F.lit(False)
    for count_col, rate_col in pairs:
        expected = F.col(count_col) * 1_000_000 / F.col("population")
        bad = is_number(count_col) & is_number(rate_col) & (
            F.abs(expected - F.col(rate_col)) > F.lit(abs_tol) + F.lit(rel_tol) * F.abs(expected)
        )
        mismatch = mismatch | F.coalesce(bad, F.lit(False))
    checked = valid.filter(F.col("population") > 0)
    return checked.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(mismatch).alias("rows_mismatched"),
    )
