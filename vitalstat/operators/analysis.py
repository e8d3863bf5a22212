"""Cross-source analysis: a country dimension, annual indicators aligned to
analysis years, the per-country gold table and the statistics built on it.

Per-country tables hold at most one row per three-capital code, so they are
bounded by the 17,576 possible codes whatever the data volume; joins between
them are small. Large inputs (daily rows, indicator rows) are always reduced
by a grouped aggregation before they meet a per-country table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalstat.functions.parse import finite_or_null, is_number, is_three_capitals, normalize_code, utc_date
from vitalstat.functions.text import nfc
from vitalstat.operators.indicators import (
    GDP_CURRENT,
    HEALTH_CENTRE_DENSITY,
    HOSPITAL_BEDS,
    HOSPITAL_DENSITY,
)
from vitalstat.operators.names import most_common_each

ANALYSIS_YEARS = (2020, 2024)


def country_dimension(valid_daily: DataFrame, health: DataFrame, gdp: DataFrame, metadata: DataFrame) -> DataFrame:
    """One row per three-capital code found in any source, with a name chosen
    by source priority (daily, health, metadata, economy feed), the most
    common continent and health region, metadata attributes and presence
    flags per source.

    Every source is read once and reduced to a row per code; the rows of all
    sources are then merged by code. Of metadata rows whose codes differ only
    in case or spaces, the greatest counts."""

    def counted(df: DataFrame, *columns: Column) -> DataFrame:
        return df.filter(is_three_capitals("country_code")).groupBy("country_code", *columns).agg(F.count(F.lit(1)).alias("rows"))

    def composed(df: DataFrame) -> DataFrame:
        return df.withColumn("country_name", nfc("country_name"))

    economy_name = F.when(F.col("indicator_code") == GDP_CURRENT, F.col("country_name")).alias("economy_name")
    code = "country_code"
    sources = [
        most_common_each(composed(counted(valid_daily, F.col("country_name"), F.col("continent"))), code, ["country_name", "continent"])
        .select(code, F.col("country_name").alias("daily_name"), "continent", F.lit(True).alias("in_daily")),
        most_common_each(composed(counted(health, F.col("country_name"), F.col("parent_location_code"))), code, ["country_name", "parent_location_code"])
        .select(code, F.col("country_name").alias("health_name"), F.col("parent_location_code").alias("health_region_code"), F.lit(True).alias("in_health")),
        most_common_each(counted(gdp, economy_name), code, ["economy_name"]).withColumn("in_gdp", F.lit(True)),
        metadata.select(normalize_code(code).alias(code), F.struct("table_name", "region", "income_group").alias("meta")).filter(is_three_capitals(code)),
    ]
    merged = reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), sources)
    merged = merged.groupBy(code).agg(*[F.max(c).alias(c) for c in merged.columns if c != code])
    return merged.select(
        code,
        F.coalesce("daily_name", "health_name", "meta.table_name", "economy_name").alias("country_name"),
        "continent", "health_region_code", "meta.region", "meta.income_group",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("in_daily", "in_gdp", "in_health")],
    )


def indicator_values(upserted: DataFrame, gdp: DataFrame) -> DataFrame:
    """Annual indicator values in one long form (country_code, indicator_code,
    dim1, year, value): merged health values plus current-price output per
    person of non-aggregate countries."""
    health = upserted.filter(F.col("value").isNotNull()).select(
        "country_code", "indicator_code", "dim1", "year", "value"
    )
    economy = gdp.filter((F.col("indicator_code") == GDP_CURRENT) & ~F.col("is_aggregate")).select(
        "country_code", "indicator_code", F.lit(None).cast("string").alias("dim1"), "year", "value"
    )
    return health.unionByName(economy)


def align_annual(values: DataFrame, first_year: int = ANALYSIS_YEARS[0], last_year: int = ANALYSIS_YEARS[1]) -> DataFrame:
    """For each country, analysis year Y and indicator series, the value of
    the greatest year at or before Y.

    An as-of join without a range join: each value is offered to every
    analysis year at or after its own (at most ``last_year - first_year + 1``
    copies), and the greatest offered year wins per (country, Y, series).
    """
    offered = values.filter(F.col("year") <= last_year).select(
        "country_code", "indicator_code", "dim1", "year", "value",
        F.explode(F.sequence(F.greatest(F.col("year"), F.lit(first_year)), F.lit(last_year))).alias("__y"),
    )
    best = offered.groupBy("country_code", "__y", "indicator_code", "dim1").agg(
        F.max(F.struct("year", "value")).alias("__b")
    )
    return best.select(
        "country_code", F.col("__y").cast("int").alias("year"), "indicator_code", "dim1",
        F.col("__b.value").alias("value"), F.col("__b.year").cast("int").alias("value_year"),
    )


GOLD_INDICATORS = {
    "gdp_per_capita": GDP_CURRENT,
    "hospital_beds_per_10k": HOSPITAL_BEDS,
    "hospital_density": HOSPITAL_DENSITY,
    "health_centre_density": HEALTH_CENTRE_DENSITY,
}


def gold_country(dimension: DataFrame, outcome: DataFrame, aligned: DataFrame, year: int = 2020) -> DataFrame:
    """One row per country of the daily feed with its mortality outcome and
    its economy and health-capacity indicators for ``year``."""
    picked = aligned.filter((F.col("year") == year) & F.col("dim1").isNull())
    wide = picked.groupBy("country_code").agg(
        *[F.max(F.when(F.col("indicator_code") == code, F.col("value"))).alias(name) for name, code in GOLD_INDICATORS.items()]
    )
    countries = dimension.filter("in_daily").select("country_code", "country_name", "continent", "income_group")
    return (
        countries.join(outcome.select("country_code", "deaths_per_million", "cases_per_million"), "country_code", "left")
        .join(wide, "country_code", "left")
        .select(
            "country_code", "country_name", "continent", "income_group",
            "deaths_per_million", "cases_per_million", *GOLD_INDICATORS,
        )
    )


def outcome_by_band(gold: DataFrame, bands: int = 4) -> DataFrame:
    """Mortality by quantile band of output per person. ``ntile`` over the
    per-country table gives the first ``n mod bands`` bands one extra row."""
    usable = gold.filter(is_number("gdp_per_capita") & is_number("deaths_per_million"))
    banded = usable.withColumn(
        "band", F.ntile(bands).over(Window.orderBy("gdp_per_capita", "country_code")).cast("int")
    )
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("countries"),
        F.min("gdp_per_capita").alias("gdp_min"),
        F.max("gdp_per_capita").alias("gdp_max"),
        F.avg("deaths_per_million").alias("deaths_per_million_mean"),
    )


def income_group_outcomes(gold: DataFrame) -> DataFrame:
    """Mortality and output per person by income group: countries with an
    outcome, and the mean and exact median of deaths per million. The groups
    are few and each holds one row per country."""
    usable = gold.filter(F.col("income_group").isNotNull() & is_number("deaths_per_million"))
    return usable.groupBy("income_group").agg(
        F.count(F.lit(1)).alias("countries"),
        F.avg("deaths_per_million").alias("deaths_per_million_mean"),
        F.percentile("deaths_per_million", 0.5).alias("deaths_per_million_median"),
        F.avg(F.when(is_number("gdp_per_capita"), F.col("gdp_per_capita"))).alias("gdp_per_capita_mean"),
    )


def capacity_adjusted_mortality(gold: DataFrame, daily: DataFrame, least_countries: int = 4) -> DataFrame:
    """Deaths per million within each income group, after allowing for median age and
    hospital beds by ordinary least squares.

    ``adjusted`` is what the fit leaves plus the group's mean. Groups with fewer than
    ``least_countries`` countries, or whose inputs don't vary on their own, have no fit.
    The fit comes from each group's sums alone; groups hold one row per country.
    """
    age = finite_or_null("median_age")
    ages = daily.groupBy("country_code").agg(F.max_by(age, F.when(age.isNotNull(), F.col("observation_date"))).alias("median_age"))
    y, a, b = "deaths_per_million", "median_age", "hospital_beds_per_10k"
    usable = gold.join(ages, "country_code").where(F.col("income_group").isNotNull()).select(
        "country_code", "income_group", *(finite_or_null(c).alias(c) for c in (y, a, b))).dropna(subset=[y, a, b])
    groups = usable.groupBy("income_group").agg(
        F.count("*").alias("n"), *(F.avg(c).alias(f"mean_{c}") for c in (y, a, b)),
        F.var_pop(a).alias("aa"), F.var_pop(b).alias("bb"), F.covar_pop(a, b).alias("ab"),
        F.covar_pop(a, y).alias("ay"), F.covar_pop(b, y).alias("by"))
    spread = F.col("aa") * F.col("bb") - F.col("ab") * F.col("ab")
    fitted = (F.col("n") >= least_countries) & (spread > 1e-10 * F.col("aa") * F.col("bb"))
    slopes = groups.select(
        "income_group", *(f"mean_{c}" for c in (y, a, b)),
        F.when(fitted, (F.col("ay") * F.col("bb") - F.col("by") * F.col("ab")) / spread).alias("slope_a"),
        F.when(fitted, (F.col("by") * F.col("aa") - F.col("ay") * F.col("ab")) / spread).alias("slope_b"))
    expected = F.col(f"mean_{y}") + F.col("slope_a") * (F.col(a) - F.col(f"mean_{a}")) + F.col("slope_b") * (F.col(b) - F.col(f"mean_{b}"))
    return usable.join(slopes, "income_group").select(
        "country_code", "income_group", y, a, b, expected.alias("expected"), (F.col(y) - expected + F.col(f"mean_{y}")).alias("adjusted"))


def country_year_panel(yearly: DataFrame, aligned: DataFrame, dimension: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each country's yearly mortality beside that year's economy and health capacity.

    ``yearly`` has a row per country and ``year``. An economy code that ``crosswalk`` maps
    to just one daily code also stands for that country; a country's own code comes first,
    then the smallest of the others that has a value. Missing parts are null.
    """
    mapped = crosswalk.groupBy(F.col("gdp_code").alias("code")).agg(
        F.count_distinct("daily_code").alias("codes"), F.min("daily_code").alias("stands_for")).where("codes = 1")
    offered = aligned.where(F.col("dim1").isNull()).withColumnRenamed("country_code", "code")
    known = offered.select(F.col("code").alias("country_code"), F.lit("").alias("alias"), "year", "indicator_code", "value", "value_year").unionByName(
        offered.join(mapped, "code").select(F.col("stands_for").alias("country_code"), F.col("code").alias("alias"), "year", "indicator_code", "value", "value_year"))
    taken = known.groupBy("country_code", "year", "indicator_code").agg(F.min_by(F.struct("value", "value_year"), "alias").alias("taken"))

    def of(indicator: str, field: str, name: str) -> Column:
        return F.max(F.when(F.col("indicator_code") == indicator, F.col(f"taken.{field}"))).alias(name)

    wide = taken.groupBy("country_code", "year").agg(
        of(GDP_CURRENT, "value", "gdp_per_capita"), of(GDP_CURRENT, "value_year", "gdp_year"),
        of(HOSPITAL_BEDS, "value", "hospital_beds_per_10k"), of(HOSPITAL_BEDS, "value_year", "beds_year"),
        of(HOSPITAL_DENSITY, "value", "hospital_density"), of(HEALTH_CENTRE_DENSITY, "value", "health_centre_density"))
    return yearly.join(wide, ["country_code", "year"], "left").join(dimension.select("country_code", "income_group"), "country_code", "left").select(
        "country_code", "year", "income_group", "deaths", "cases", "population", "deaths_per_million", "cases_per_million",
        "gdp_per_capita", "gdp_year", "hospital_beds_per_10k", "beds_year", "hospital_density", "health_centre_density")


def _pearson(x: str, y: str) -> Column:
    return F.try_divide(F.covar_samp(x, y), F.sqrt(F.var_samp(x) * F.var_samp(y)))


def _average_rank(value: str, group: str) -> Column:
    """1-based rank within ``group``, tied values sharing their average rank."""
    ordered = Window.partitionBy(group).orderBy(value)
    ties = Window.partitionBy(group, value)
    return F.rank().over(ordered) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


CORRELATED_VARIABLES = list(GOLD_INDICATORS)


def correlations(gold: DataFrame) -> DataFrame:
    """Pearson, Spearman and partial (controlling for output per person)
    correlation of deaths per million with each indicator across countries."""
    long = gold.select(
        "country_code",
        F.col("deaths_per_million").alias("y"),
        F.col("gdp_per_capita").alias("z"),
        F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("x")) for v in CORRELATED_VARIABLES])),
    )
    pair = long.filter(is_number("x") & is_number("y"))
    ranked = pair.withColumn("rx", _average_rank("x", "variable")).withColumn("ry", _average_rank("y", "variable"))
    simple = ranked.groupBy("variable").agg(
        F.count(F.lit(1)).alias("n"), _pearson("x", "y").alias("pearson"), _pearson("rx", "ry").alias("spearman")
    )
    triple = pair.filter(is_number("z") & (F.col("variable") != "gdp_per_capita"))
    partial = triple.groupBy("variable").agg(
        F.count(F.lit(1)).alias("__n3"),
        _pearson("x", "y").alias("rxy"), _pearson("x", "z").alias("rxz"), _pearson("y", "z").alias("ryz"),
    ).select(
        "variable",
        F.when(
            # A correlation of 1 up to rounding leaves nothing to explain.
            (F.col("__n3") >= 3) & (1 - F.col("rxz") ** 2 > 1e-9) & (1 - F.col("ryz") ** 2 > 1e-9),
            F.try_divide(
                F.col("rxy") - F.col("rxz") * F.col("ryz"),
                F.sqrt((1 - F.col("rxz") ** 2) * (1 - F.col("ryz") ** 2)),
            ),
        ).alias("partial_gdp"),
    )
    variables = gold.sparkSession.createDataFrame([(v,) for v in CORRELATED_VARIABLES], "variable string")
    enough = F.col("n") >= 3
    return (
        variables.join(simple, "variable", "left").join(partial, "variable", "left")
        .select(
            "variable",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.when(enough, F.col("pearson")).alias("pearson"),
            F.when(enough, F.col("spearman")).alias("spearman"),
            F.when(enough, F.col("partial_gdp")).alias("partial_gdp"),
        )
    )


def outcome_regression(gold: DataFrame, min_rows: int = 4) -> DataFrame:
    """Ordinary least squares of deaths per million on output per person (in
    thousands) and hospital beds, with intercept.

    The fit is solved in closed form from centred second moments computed in
    one aggregation, so no row leaves the executors. No rows are returned when
    fewer than ``min_rows`` countries qualify or the design is singular.
    """
    rows = gold.filter(
        is_number("deaths_per_million") & is_number("gdp_per_capita") & is_number("hospital_beds_per_10k")
    ).select(
        F.col("deaths_per_million").alias("y"),
        (F.col("gdp_per_capita") / 1000).alias("x1"),
        F.col("hospital_beds_per_10k").alias("x2"),
    )
    m = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.covar_pop("x1", "x1").alias("s11"), F.covar_pop("x2", "x2").alias("s22"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"),
        F.covar_pop("x2", "y").alias("s2y"), F.covar_pop("y", "y").alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") ** 2
    b1 = (F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det
    b2 = (F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det
    fit = m.filter(
        (F.col("n") >= min_rows) & (det > F.lit(1e-12) * F.col("s11") * F.col("s22")) & (F.col("s11") > 0) & (F.col("s22") > 0)
    ).select(
        "n", "my", "m1", "m2", "s1y", "s2y", "syy", b1.alias("b1"), b2.alias("b2"),
    ).select(
        "n",
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("b0"), "b1", "b2",
        F.when(
            F.col("syy") > 0,
            1 - (F.col("syy") - F.col("b1") * F.col("s1y") - F.col("b2") * F.col("s2y")) / F.col("syy"),
        ).alias("r2"),
    )
    terms = F.inline(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("b0").alias("coefficient")),
        F.struct(F.lit("gdp_per_capita_thousands").alias("term"), F.col("b1").alias("coefficient")),
        F.struct(F.lit("hospital_beds_per_10k").alias("term"), F.col("b2").alias("coefficient")),
    ))
    return fit.select(terms, F.col("n").cast("bigint").alias("n"), "r2")


def continent_daily_rollup(daily: DataFrame, dimension: DataFrame) -> DataFrame:
    """Daily new cases and deaths per continent plus a world row per day, from
    country rows. One aggregation over grouping sets (day, continent) and
    (day); countries without a continent count only in the world rows."""
    continents = dimension.select("country_code", "continent")
    rows = daily.select("country_code", "observation_date", "new_cases", "new_deaths").join(
        continents, "country_code", "left"
    )
    rolled = rows.rollup("observation_date", "continent").agg(
        F.count(F.lit(1)).alias("countries"),
        F.coalesce(F.sum(F.when(~F.isnan("new_cases"), F.col("new_cases"))), F.lit(0.0)).alias("new_cases"),
        F.coalesce(F.sum(F.when(~F.isnan("new_deaths"), F.col("new_deaths"))), F.lit(0.0)).alias("new_deaths"),
        F.grouping_id().alias("__g"),
    )
    kept = rolled.filter(
        ((F.col("__g") == 0) & F.col("continent").isNotNull()) | (F.col("__g") == 1)
    )
    return kept.select(
        F.when(F.col("__g") == 0, F.lit("continent")).otherwise(F.lit("world")).alias("level"),
        "continent", "observation_date", "countries", "new_cases", "new_deaths",
    )


QUANTILE_LEVELS = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_quantiles(daily: DataFrame, dimension: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of new cases per million per continent. Each
    returned value is an input value whose rank is within ``1/accuracy`` of
    the exact rank, from mergeable sketches (no full sort)."""
    rows = daily.select("country_code", "new_cases_per_million").filter(is_number("new_cases_per_million")).join(
        dimension.select("country_code", "continent").filter(F.col("continent").isNotNull()), "country_code"
    )
    q = rows.groupBy("continent").agg(
        F.percentile_approx("new_cases_per_million", QUANTILE_LEVELS, accuracy).alias("__q"),
        F.count(F.lit(1)).alias("n"),
    )
    return q.select(
        "continent",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILE_LEVELS]).alias("p"), F.col("__q").alias("value"))),
        "n",
    ).select("continent", "p", "value", "n")


def coverage_report(valid_daily: DataFrame, gdp: DataFrame, health: DataFrame) -> DataFrame:
    """Per source and year: countries with data, and how many of them never
    appear among valid daily rows. The daily code set is bounded by the
    number of possible three-capital codes and is broadcast."""
    daily_pairs = valid_daily.select(
        F.lit("daily").alias("source"), F.year("observation_date").alias("year"), "country_code"
    )
    gdp_pairs = gdp.filter(F.col("indicator_code") == GDP_CURRENT).select(
        F.lit("gdp").alias("source"), "year", "country_code"
    )
    health_pairs = health.filter(F.col("value").isNotNull() & F.col("year").isNotNull()).select(
        F.col("indicator_code").alias("source"), "year", "country_code"
    )
    pairs = (
        daily_pairs.unionByName(gdp_pairs).unionByName(health_pairs)
        .filter(is_three_capitals("country_code")).distinct()
    )
    daily_codes = valid_daily.select(F.col("country_code").alias("__d")).distinct()
    flagged = pairs.join(F.broadcast(daily_codes), F.col("country_code") == F.col("__d"), "left")
    return flagged.groupBy("source", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("countries"),
        F.count_if(F.col("__d").isNull()).alias("not_in_daily"),
    )


def data_freshness(daily_feed: DataFrame, valid_daily: DataFrame, gdp_feed: DataFrame, gdp: DataFrame,
                   health_feed: DataFrame, health: DataFrame) -> DataFrame:
    """Per source: files received, when the last one landed, and how recent
    its data is (latest day for the daily feed, latest year otherwise)."""
    daily_files = daily_feed.agg(
        F.count_distinct("source_file").alias("files"), F.max("file_modified_at").alias("last_file_at")
    ).withColumn("source", F.lit("daily"))
    daily_latest = valid_daily.filter(F.col("observation_date") <= utc_date("file_modified_at")).agg(
        F.max("observation_date").alias("latest_date")
    ).withColumn("source", F.lit("daily"))
    gdp_files = gdp_feed.agg(
        F.count_distinct("source_file").alias("files"), F.max("file_modified_at").alias("last_file_at")
    ).withColumn("source", F.lit("gdp"))
    gdp_latest = gdp.agg(F.max("year").alias("latest_year")).withColumn("source", F.lit("gdp"))
    health_files = health_feed.groupBy(F.col("indicator_code").alias("source")).agg(
        F.count_distinct("source_file").alias("files"), F.max("file_modified_at").alias("last_file_at")
    )
    health_latest = health.filter(F.col("value").isNotNull()).groupBy(F.col("indicator_code").alias("source")).agg(
        F.max("year").alias("latest_year")
    )
    files = daily_files.unionByName(gdp_files).unionByName(health_files)
    latest = (
        daily_latest.select("source", "latest_date", F.year("latest_date").alias("latest_year"))
        .unionByName(gdp_latest.select("source", F.lit(None).cast("date").alias("latest_date"), "latest_year"))
        .unionByName(health_latest.select("source", F.lit(None).cast("date").alias("latest_date"), "latest_year"))
    )
    return files.join(latest, "source", "left").select(
        "source", "files", "last_file_at", "latest_date", F.col("latest_year").cast("int").alias("latest_year")
    )


def crosswalk_candidates(gdp: DataFrame, valid_daily: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs of the economy feed whose three-capital
    code never appears among valid daily rows."""
    daily_codes = valid_daily.select(F.col("country_code").alias("__d")).distinct()
    pairs = gdp.filter(is_three_capitals("country_code")).select(
        F.col("country_code").alias("gdp_code"), F.col("country_name").alias("gdp_name")
    ).distinct()
    return pairs.join(F.broadcast(daily_codes), F.col("gdp_code") == F.col("__d"), "left_anti")
