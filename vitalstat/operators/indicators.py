"""Annual indicators: the wide output-per-person feed and the long health
indicator feed, typed, merged to their newest values and checked.

Both feeds are small per country and year but repeat across release files.
Reductions to the newest row use ``max`` over a struct of the ordering
columns, which aggregates partially before the shuffle; windows run per
series (one row per year or per file), never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstat.functions.parse import (
    is_three_capitals,
    normalize_code,
    parse_boolean_word,
    parse_double,
    parse_int,
    parse_iso_timestamp,
    strip_whitespace,
    trim_spaces,
)

# Year columns of the wide feed: y1990 .. y2024.
FIRST_YEAR, LAST_YEAR = 1990, 2024
YEAR_COLUMNS = [f"y{y}" for y in range(FIRST_YEAR, LAST_YEAR + 1)]
GDP_ID_COLUMNS = ["country_name", "country_code", "indicator_name", "indicator_code"]
GDP_FEED_COLUMNS = [*GDP_ID_COLUMNS, *YEAR_COLUMNS]

# Output per person in current prices, and in constant prices.
GDP_CURRENT = "ECO.OUT.PCAP.CD"
GDP_CONSTANT = "ECO.OUT.PCAP.KD"

# The four health indicator feeds, by indicator code.
HEALTH_CENTRE_DENSITY = "HF_CENTRE_DENS"
HOSPITAL_BEDS = "HF_BEDS_10K"
HOSPITAL_DENSITY = "HF_HOSP_DENS"
MEDICINE_AVAILABILITY = "HF_MED_AVAIL"

# The 34 columns of a health indicator export, in file order.
HEALTH_FEED_COLUMNS = [
    "indicator_code", "indicator", "value_type", "parent_location_code", "parent_location",
    "location_type", "spatial_dim_value_code", "location", "period_type", "period",
    "is_latest_year", "dim1_type", "dim1", "dim1_value_code", "dim2_type", "dim2",
    "dim2_value_code", "dim3_type", "dim3", "dim3_value_code", "data_source_dim_value_code",
    "data_source", "fact_value_numeric_prefix", "fact_value_numeric", "fact_value_uom",
    "fact_value_numeric_low_prefix", "fact_value_numeric_low", "fact_value_numeric_high_prefix",
    "fact_value_numeric_high", "value", "fact_value_translation_id", "fact_comments",
    "language", "date_modified",
]

SERIES_KEY = ["indicator_code", "country_code", "dim1"]


def gdp_value(text: Column) -> Column:
    """Wide-feed cell text as a number: surrounding spaces and every ``,``
    removed, then read as a double; ``'..'`` and other text give null."""
    return parse_double(F.regexp_replace(strip_whitespace(text), ",", ""))


def newest_gdp_rows(gdp: DataFrame) -> DataFrame:
    """Per raw (country_code, indicator_code), the row of its newest file
    (latest ``file_modified_at``, ties to the greatest ``source_file``)."""
    ordered = ["file_modified_at", "source_file", "country_name", "indicator_name", *YEAR_COLUMNS]
    best = gdp.groupBy("country_code", "indicator_code").agg(F.max(F.struct(*ordered)).alias("__b"))
    return best.select("country_code", "indicator_code", *[F.col(f"__b.{c}").alias(c) for c in ordered])


def unpivot_years(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per wide row and year: the ``keep`` columns, ``year`` (int) and
    the cell ``text``."""
    cells = F.inline(
        F.array(*[F.struct(F.lit(int(c[1:])).alias("year"), F.col(c).alias("text")) for c in YEAR_COLUMNS])
    )
    return df.select(*keep, cells)


def silver_gdp(gdp: DataFrame) -> DataFrame:
    """One typed row per (country, indicator, year) with a value, taken from
    the newest file of each country and indicator."""
    newest = newest_gdp_rows(gdp)
    long = unpivot_years(newest, ["country_code", "country_name", "indicator_code", "indicator_name", "source_file"])
    code = normalize_code("country_code")
    return long.select(
        code.alias("country_code"),
        trim_spaces("country_name").alias("country_name"),
        "indicator_code", "indicator_name",
        F.col("year").cast("int").alias("year"),
        gdp_value(F.col("text")).alias("value"),
        code.startswith("ZZ_").alias("is_aggregate"),
        "source_file",
    ).filter(F.col("value").isNotNull())


def gdp_growth(silver: DataFrame, indicator: str = GDP_CONSTANT) -> DataFrame:
    """Year-over-year growth in percent of one indicator per country, where
    the previous year has a non-zero value."""
    series = silver.filter((F.col("indicator_code") == indicator) & ~F.col("is_aggregate"))
    w = Window.partitionBy("country_code").orderBy("year")
    lagged = series.select(
        "country_code", "year", "value",
        F.lag("year").over(w).alias("__py"), F.lag("value").over(w).alias("__pv"),
    )
    return lagged.filter((F.col("__py") == F.col("year") - 1) & (F.col("__pv") != 0)).select(
        "country_code", "year", ((F.col("value") / F.col("__pv") - 1) * 100).alias("growth_pct")
    )


def gdp_revision_history(gdp: DataFrame) -> DataFrame:
    """How each (country, indicator, year) value changed from one release file
    to the next holding the row, nulls included (a first publication is a
    change). The window per cell spans one row per release file."""
    cells = unpivot_years(gdp, ["country_code", "indicator_code", "source_file", "file_modified_at"]).select(
        normalize_code("country_code").alias("country_code"), "indicator_code", "year",
        "source_file", "file_modified_at", gdp_value(F.col("text")).alias("value"),
    )
    per_file = cells.groupBy("country_code", "indicator_code", "year", "source_file").agg(
        F.max("file_modified_at").alias("file_modified_at"), F.max("value").alias("value")
    )
    w = Window.partitionBy("country_code", "indicator_code", "year").orderBy("file_modified_at", "source_file")
    lagged = per_file.select(
        "country_code", "indicator_code", F.col("year").cast("int").alias("year"), "source_file",
        F.lag("source_file").over(w).alias("previous_source_file"),
        F.lag("value").over(w).alias("old_value"), F.col("value").alias("new_value"),
    )
    changed = F.col("previous_source_file").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return lagged.filter(changed).withColumn(
        "revision_pct",
        F.when(F.col("old_value") != 0, (F.col("new_value") / F.col("old_value") - 1) * 100),
    )


def gdp_quality_rules(gdp: DataFrame, metadata: DataFrame) -> DataFrame:
    """Failures per rule over rows and year cells of the wide feed.

    Row rules: ``code_format``, ``unknown_code`` (a three-capital code absent
    from the metadata), ``duplicate_key`` (code and indicator repeated within
    a file). Cell rules: ``missing_marker``, ``value_unparsed`` and
    ``value_not_positive``. The set of known codes is bounded by the 17,576
    possible three-capital codes, so it is broadcast.
    """
    known = metadata.select(normalize_code("country_code").alias("__known")).filter(
        is_three_capitals("__known")
    ).distinct()
    code = normalize_code("country_code")
    staged = gdp.withColumn("__code", code).join(
        F.broadcast(known), F.col("__code") == F.col("__known"), "left"
    )

    def cell_count(pred) -> Column:
        total = F.lit(0)
        for c in YEAR_COLUMNS:
            total = total + F.coalesce(pred(F.col(c)), F.lit(False)).cast("int")
        return total

    def is_marker(t: Column) -> Column:
        return strip_whitespace(t) == ".."

    def unparsed(t: Column) -> Column:
        return t.isNotNull() & ~is_marker(t) & gdp_value(t).isNull()

    def not_positive(t: Column) -> Column:
        v = gdp_value(t)
        return F.isnan(v) | (F.abs(v) == float("inf")) | (v <= 0)

    three = is_three_capitals("__code")
    per_key = staged.groupBy("source_file", "__code", "indicator_code").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(~three & ~F.coalesce(F.col("__code").startswith("ZZ_"), F.lit(False))).alias("code_format"),
        F.count_if(three & F.col("__known").isNull()).alias("unknown_code"),
        F.sum(cell_count(is_marker)).alias("missing_marker"),
        F.sum(cell_count(unparsed)).alias("value_unparsed"),
        F.sum(cell_count(not_positive)).alias("value_not_positive"),
    )
    totals = per_key.agg(
        F.sum("__rows").alias("__rows"),
        *[F.sum(r).alias(r) for r in ["code_format", "unknown_code", "missing_marker", "value_unparsed", "value_not_positive"]],
        F.sum(F.when(F.col("__rows") > 1, F.col("__rows")).otherwise(0)).alias("duplicate_key"),
    )
    n_years = len(YEAR_COLUMNS)
    rules = [
        ("code_format", "row"), ("unknown_code", "row"), ("duplicate_key", "row"),
        ("missing_marker", "cell"), ("value_unparsed", "cell"), ("value_not_positive", "cell"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule"), F.lit(unit).alias("unit"),
                F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("failures"),
                (F.coalesce(F.col("__rows"), F.lit(0)) * (1 if unit == "row" else n_years)).cast("bigint").alias("checked"),
            )
            for r, unit in rules
        ]
    )
    return totals.select(F.inline(rows))


def silver_health(health: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the health indicator rows into one long table, one row per input
    row, valued from the numeric measure."""
    return health.select(
        "indicator_code",
        F.col("indicator").alias("indicator_name"),
        "value_type",
        normalize_code("spatial_dim_value_code").alias("country_code"),
        trim_spaces("location").alias("country_name"),
        "parent_location_code",
        parse_int("period").alias("year"),
        parse_boolean_word("is_latest_year").alias("is_latest_year"),
        "dim1_type", "dim1",
        parse_double("fact_value_numeric").alias("value"),
        F.col("value").alias("display_value"),
        F.col("fact_comments").alias("comments"),
        parse_iso_timestamp("date_modified").alias("date_modified"),
        "source_file",
        *keep,
    )


# Order in which one row wins over another for the same indicator, country, year and sector.
INDICATOR_KEY = ["indicator_code", "country_code", "year", "dim1"]
INDICATOR_ORDER = ["date_modified", "file_modified_at", "source_file", "value", "is_latest_year"]


def newest_indicator_values(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The newest row per (indicator, country, year, sector), null sector as
    its own value, rows without a year left out. The winner has the latest
    ``date_modified``, then the latest file, then the greatest
    ``source_file``, then the greatest value (null lowest).

    ``typed`` is the typed health table with ``file_modified_at`` kept. The
    result does not depend on the order in which files are merged.
    """
    best = (
        typed.filter(F.col("year").isNotNull())
        .groupBy(*INDICATOR_KEY)
        .agg(F.max(F.struct(*INDICATOR_ORDER)).alias("__b"))
    )
    return best.select(
        "indicator_code", "country_code", "year", "dim1",
        F.col("__b.value").alias("value"),
        F.col("__b.date_modified").alias("date_modified"),
        F.col("__b.source_file").alias("source_file"),
        F.col("__b.is_latest_year").alias("is_latest_year"),
        *[F.col(f"__b.{c}").alias(c) for c in keep],
    )


def latest_indicator_value(upserted: DataFrame) -> DataFrame:
    """Per (indicator, country, sector): the greatest year with a value and
    that value."""
    best = upserted.filter(F.col("value").isNotNull()).groupBy(*SERIES_KEY).agg(
        F.max(F.struct("year", "value")).alias("__b")
    )
    return best.select(*SERIES_KEY, F.col("__b.year").alias("year"), F.col("__b.value").alias("value"))


def latest_flag_check(upserted: DataFrame) -> DataFrame:
    """Series whose latest-year flags do not mark exactly their greatest year."""
    per_series = upserted.groupBy(*SERIES_KEY).agg(
        F.max("year").alias("latest_year"),
        F.array_sort(F.collect_set(F.when(F.col("is_latest_year"), F.col("year")))).alias("flagged_years"),
    )
    return per_series.filter(
        ~F.coalesce(F.col("flagged_years") == F.array(F.col("latest_year")), F.lit(False))
    )


def indicator_gap_fill(upserted: DataFrame) -> DataFrame:
    """Every year from a series' first to its last reported year; missing
    years take the straight-line value between the nearest reported years."""
    reported = upserted.filter(F.col("value").isNotNull()).select(*SERIES_KEY, "year", "value")
    spans = reported.groupBy(*SERIES_KEY).agg(F.min("year").alias("__lo"), F.max("year").alias("__hi"))
    years = spans.select(*SERIES_KEY, F.explode(F.sequence("__lo", "__hi")).alias("year"))
    values = reported.select(*[F.col(k).alias(f"__r_{k}") for k in SERIES_KEY], F.col("year").alias("__r_year"), "value")
    match = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in SERIES_KEY] + [F.col("year") == F.col("__r_year")]
    joined = years.join(values, on=match, how="left").select(*SERIES_KEY, "year", "value")
    key = Window.partitionBy(*SERIES_KEY).orderBy("year")
    before = key.rowsBetween(Window.unboundedPreceding, 0)
    after = key.rowsBetween(0, Window.unboundedFollowing)
    known_year = F.when(F.col("value").isNotNull(), F.col("year"))
    framed = joined.select(
        *SERIES_KEY, "year", "value",
        F.last(known_year, ignorenulls=True).over(before).alias("__y0"),
        F.last("value", ignorenulls=True).over(before).alias("__v0"),
        F.first(known_year, ignorenulls=True).over(after).alias("__y1"),
        F.first("value", ignorenulls=True).over(after).alias("__v1"),
    )
    interpolated = F.col("__v0") + (F.col("__v1") - F.col("__v0")) * (F.col("year") - F.col("__y0")) / (
        F.col("__y1") - F.col("__y0")
    )
    return framed.select(
        *SERIES_KEY, F.col("year").cast("int").alias("year"),
        F.when(F.col("value").isNotNull(), F.col("value")).otherwise(interpolated).alias("value"),
        F.col("value").isNull().alias("imputed"),
    )


def indicator_outliers(latest: DataFrame, fence: float = 3.0) -> DataFrame:
    """Values beyond ``fence`` interquartile ranges outside the quartiles of
    their indicator. Quartiles are exact, interpolated between closest ranks;
    the per-indicator table holds one row per indicator."""
    stats = latest.groupBy("indicator_code").agg(
        F.percentile("value", 0.25).alias("q1"), F.percentile("value", 0.75).alias("q3")
    )
    joined = latest.join(stats, "indicator_code")
    iqr = F.col("q3") - F.col("q1")
    out = (F.col("value") > F.col("q3") + fence * iqr) | (F.col("value") < F.col("q1") - fence * iqr)
    return joined.filter(out).select(*SERIES_KEY, "year", "value", "q1", "q3")


def health_quality_rules(typed: DataFrame) -> DataFrame:
    """Failures per rule over the typed health rows, with the total row count."""
    rules = {
        "required_value": F.col("value").isNull(),
        "year_unparsed": F.col("year").isNull(),
        "flag_unparsed": F.col("is_latest_year").isNull(),
        "code_format": ~is_three_capitals("country_code"),
        "negative_value": F.coalesce(F.col("value") < 0, F.lit(False)),
        "percent_above_100": F.coalesce(
            (F.col("indicator_code") == MEDICINE_AVAILABILITY) & (F.col("value") > 100), F.lit(False)
        ),
    }
    per_key = typed.groupBy("indicator_code", "country_code", "year", "dim1", "source_file").agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(p).alias(r) for r, p in rules.items()]
    )
    totals = per_key.agg(
        F.sum("__rows").alias("__rows"),
        *[F.sum(r).alias(r) for r in rules],
        F.sum(F.when(F.col("__rows") > 1, F.col("__rows")).otherwise(0)).alias("duplicate_key"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("rule"),
                F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("failed_rows"),
                F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("total_rows"),
            )
            for r in [*rules, "duplicate_key"]
        ]
    )
    return totals.select(F.inline(rows))
