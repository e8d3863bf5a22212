"""What was known when: reports of a country and day as files brought them.

Rows of one file are first reduced to one report per country and day. What follows
works on these reports, not on raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalstat.functions.parse import finite_or_null, utc_date
from vitalstat.operators.daily import KEY_COLUMNS
from vitalstat.operators.series import mortality_outcome
from vitalstat.operators.snapshots import best_row


def reporting_completeness(valid: DataFrame) -> DataFrame:
    """How complete daily case counts are, by the days since the day they describe.

    Each file's report of a country and day is set against the final one, which the
    newest file holds. Reports count when both have a finite number of new cases and
    the file isn't older than the day.
    """
    reports = best_row(valid, [*KEY_COLUMNS, "source_file"], None)
    newest = Window.partitionBy(*KEY_COLUMNS).orderBy(F.desc("file_modified_at"), F.desc("source_file"))
    compared = reports.select(
        F.date_diff(utc_date("file_modified_at"), "observation_date").alias("delay_days"),
        finite_or_null("new_cases").alias("reported"),
        F.row_number().over(newest).alias("age"),
        finite_or_null(F.first("new_cases").over(newest)).alias("final"),
    ).where("age > 1 and delay_days >= 0 and reported is not null and final is not null")
    return compared.groupBy("delay_days").agg(
        F.count("*").alias("reports"), F.sum("reported").alias("reported_cases"), F.sum("final").alias("final_cases")
    ).withColumn("completeness", F.when(F.col("final_cases") > 0, F.col("reported_cases") / F.col("final_cases")))


def mortality_vintages(
    valid: DataFrame, landed: DataFrame,
    period_start: dt.date = dt.date(2020, 1, 1), period_end: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Each country's mortality outcome as it stood at the end of every month.

    ``landed`` has the ``file_modified_at`` of all files; there is a vintage for every
    UTC month between the first and the last. A month's newest report of a country and
    day stands until a later month brings another one, so each report is copied to the
    months in which it stood, and no month reads the feed again.
    """
    month = F.trunc(utc_date("file_modified_at"), "month")
    last = landed.agg(F.max(month).alias("last_month"))
    in_period = valid.where(F.col("observation_date").between(F.lit(period_start), F.lit(period_end)))
    known = best_row(in_period.withColumn("since", month), [*KEY_COLUMNS, "since"], None)
    until = F.add_months(F.lead("since").over(Window.partitionBy(*KEY_COLUMNS).orderBy("since")), -1)
    standing = known.withColumn("until", until).join(F.broadcast(last)).select(  # one row
        "*", F.explode(F.sequence("since", F.coalesce("until", "last_month"), F.expr("interval 1 month"))).alias("vintage"))
    return mortality_outcome(standing, period_start, period_end, by=("vintage",))


def corrected_daily_counts(daily: DataFrame) -> DataFrame:
    """Daily counts with negative corrections taken off the days before them.

    A correction uses up the latest earlier day first, then the one before; what no
    earlier day can bear is dropped. So a day keeps its count but for the deepest fall of
    the running total after it, and one pass from the last day to the first finds that.
    Values that aren't finite take no part and give null.
    """
    forward = Window.partitionBy("country_code").orderBy("observation_date").rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("country_code").orderBy(F.desc("observation_date")).rowsBetween(Window.unboundedPreceding, -1)
    names = {"new_cases": "corrected_cases", "new_deaths": "corrected_deaths"}
    totals = daily.select(*KEY_COLUMNS, *names, *(
        F.sum(F.coalesce(finite_or_null(c), F.lit(0.0))).over(forward).alias(f"{c}_total") for c in names))
    lowest = totals.select("*", *(F.min(f"{c}_total").over(later).alias(f"{c}_lowest") for c in names))
    corrected = []
    for c, name in names.items():
        fall = F.least(F.coalesce(F.col(f"{c}_lowest") - F.col(f"{c}_total"), F.lit(0.0)), F.lit(0.0))
        corrected.append(F.when(finite_or_null(c).isNotNull(), F.greatest(F.col(c) + fall, F.lit(0.0))).alias(name))
    return lowest.select(*KEY_COLUMNS, *names, *corrected)
