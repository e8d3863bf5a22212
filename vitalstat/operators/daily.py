"""The daily country feed: raw layout, the cleaned ("silver") mapping, and
the row rules built on it.

The cleaned table keeps every raw row. Cleaning is one projection, so the
optimizer prunes unused raw columns at the scan and the whole mapping runs in
one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vitalstat.functions.parse import (
    is_below_zero,
    is_three_capitals,
    nan_if_unusual,
    normalize_code,
    parse_bigint,
    parse_checked_double,
    parse_date,
    parse_double,
    trim_spaces,
    utc_date,
)

# The 24 text columns of a daily feed file, in file order.
FEED_COLUMNS = [
    "code", "country", "continent", "date", "population",
    "population_density", "median_age", "life_expectancy", "gdp_per_capita",
    "extreme_poverty", "diabetes_prevalence", "hospital_beds_per_thousand",
    "new_cases", "new_cases_per_million", "new_cases_smoothed",
    "new_cases_smoothed_per_million", "total_cases", "total_cases_per_million",
    "new_deaths", "new_deaths_per_million", "new_deaths_smoothed",
    "new_deaths_smoothed_per_million", "total_deaths", "total_deaths_per_million",
]

# The 19 double-valued measures; they keep their feed names in the cleaned table.
MEASURE_COLUMNS = FEED_COLUMNS[5:]

# Columns that carry where a row came from.
LINEAGE_COLUMNS = ["source_file", "file_modified_at"]

# The cleaned table, in order.
SILVER_COLUMNS = [
    "country_code", "country_name", "continent", "observation_date", "population",
    *MEASURE_COLUMNS,
    "has_negative_case_correction", "has_negative_death_correction",
]

SILVER_DDL = ", ".join(
    [
        "country_code string", "country_name string", "continent string",
        "observation_date date", "population bigint",
        *[f"{m} double" for m in MEASURE_COLUMNS],
        "has_negative_case_correction boolean", "has_negative_death_correction boolean",
    ]
)

# Grain of the daily table.
KEY_COLUMNS = ["country_code", "observation_date"]

# Fields that are parsed into a typed value and so can fail to parse.
TYPED_FEED_COLUMNS = ["date", "population", *MEASURE_COLUMNS]


def raw(name: str) -> Column:
    """A raw column by name, quoted so dots or spaces in a header are literal."""
    return F.col(f"`{name}`")


def line_digest() -> Column:
    """SHA-256 of all 24 texts of a line; lengths keep neighbouring texts and nulls apart."""
    texts = [F.coalesce(F.concat(F.octet_length(raw(c)).cast("string"), F.lit(":"), raw(c)), F.lit("-")) for c in FEED_COLUMNS]
    return F.sha2(F.concat(*texts), 256)


def parsed_field(name: str) -> Column:
    """The typed value of one raw field under the cleaning rules."""
    if name == "date":
        return parse_date(raw(name))
    if name == "population":
        return parse_bigint(raw(name))
    return parse_double(raw(name))


def silver_projection(number: Callable[[Column], Column] = parse_double) -> list[Column]:
    """The 26 cleaned columns as expressions over the raw feed columns; ``number`` reads
    a measure."""
    new_cases = number(raw("new_cases"))
    new_deaths = number(raw("new_deaths"))
    return [
        normalize_code(raw("code")).alias("country_code"),
        trim_spaces(raw("country")).alias("country_name"),
        trim_spaces(raw("continent")).alias("continent"),
        parse_date(raw("date")).alias("observation_date"),
        parse_bigint(raw("population")).alias("population"),
        *[number(raw(m)).alias(m) for m in MEASURE_COLUMNS],
        is_below_zero(new_cases).alias("has_negative_case_correction"),
        is_below_zero(new_deaths).alias("has_negative_death_correction"),
    ]


def clean_daily(feed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Map raw daily rows to the 26 cleaned columns, one row out per row in.

    Columns named in ``keep`` (lineage, for instance) are carried through
    unchanged after the cleaned columns.
    """
    return feed.select(*silver_projection(), *[raw(k) for k in keep])


def clean_whole_rows(feed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """``clean_daily`` for results that are stored with all measures.

    It checks a row's measures together, which is cheaper, but reads all of them even
    where few are used.
    """
    checked = feed.select("*", nan_if_unusual([raw(m) for m in MEASURE_COLUMNS]).alias("__unusual"))
    columns = silver_projection(lambda text: parse_checked_double(text, "__unusual"))
    return checked.select(*columns, *[raw(k) for k in keep])


def keep_three_capital_codes(silver: DataFrame) -> DataFrame:
    """Rows whose code is exactly three ASCII capitals; drops aggregates,
    nulls and malformed codes."""
    return silver.filter(is_three_capitals("country_code"))


def keep_parsed_dates(silver: DataFrame) -> DataFrame:
    """Rows whose observation date parsed."""
    return silver.filter(F.col("observation_date").isNotNull())


def valid_daily_rows(feed: DataFrame, clean: Callable[..., DataFrame] = clean_daily) -> DataFrame:
    """Cleaned rows with lineage that pass both the code and the date filter."""
    cleaned = clean(feed, keep=LINEAGE_COLUMNS)
    return keep_parsed_dates(keep_three_capital_codes(cleaned))


def rescued_flags(names: Iterable[str] = TYPED_FEED_COLUMNS) -> list[Column]:
    """Per typed field: raw text present but its parse is null."""
    return [raw(n).isNotNull() & parsed_field(n).isNull() for n in names]


def rescued_json() -> Column:
    """Compact JSON object of the raw texts that failed to parse, keys in feed
    order; ``'{}'`` when nothing failed. ``to_json`` drops null struct fields."""
    fields = [
        F.when(raw(n).isNotNull() & parsed_field(n).isNull(), raw(n)).alias(n)
        for n in TYPED_FEED_COLUMNS
    ]
    return F.to_json(F.struct(*fields))


def rescued_data(feed: DataFrame) -> DataFrame:
    """Rows with at least one raw value that does not fit its cleaned type,
    with those values kept as JSON in ``_rescued_data``."""
    any_rescued = F.greatest(*[f.cast("int") for f in rescued_flags()]) == 1
    return feed.filter(any_rescued).select(
        raw("source_file").alias("source_file"),
        raw("code").alias("code"),
        raw("date").alias("date"),
        rescued_json().alias("_rescued_data"),
    )


# Row rules of the daily quality checks, in reporting order.
ROW_RULES = [
    "required_country_code",
    "required_observation_date",
    "code_format",
    "type_mismatch",
    "range_population",
    "range_measure",
    "future_date",
]


# Cleaned column holding the parsed value of each typed raw field.
PARSED_NAME = {"date": "observation_date", "population": "population", **{m: m for m in MEASURE_COLUMNS}}


def row_rule_checks(type_mismatch: Column) -> dict[str, Column]:
    """Each row rule as a non-null boolean over cleaned rows with lineage.

    ``type_mismatch`` is passed in because it needs the raw text; comparisons
    with null never fail a range rule.
    """
    measures_bad = F.lit(False)
    for m in MEASURE_COLUMNS:
        c = F.col(m)
        measures_bad = measures_bad | F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(False))
    totals_negative = F.coalesce(F.col("total_cases") < 0, F.lit(False)) | F.coalesce(
        F.col("total_deaths") < 0, F.lit(False)
    )
    return {
        "required_country_code": F.col("country_code").isNull(),
        "required_observation_date": F.col("observation_date").isNull(),
        "code_format": F.col("country_code").isNotNull() & ~is_three_capitals("country_code"),
        "type_mismatch": F.coalesce(type_mismatch, F.lit(False)),
        "range_population": F.coalesce(F.col("population") <= 0, F.lit(False)),
        "range_measure": measures_bad | totals_negative,
        "future_date": F.coalesce(
            F.col("observation_date") > utc_date(F.col("file_modified_at")), F.lit(False)
        ),
    }


def clean_with_rule_checks(feed: DataFrame) -> DataFrame:
    """Cleaned rows with lineage plus one boolean column per row rule
    (``rule_<name>``).

    The first projection parses each field once and keeps the raw text of the
    typed fields; the rules then read those columns. The optimizer keeps the
    two projections apart because merging them would parse values twice.
    """
    staged = feed.select(
        *silver_projection(),
        raw("source_file").alias("source_file"),
        raw("file_modified_at").alias("file_modified_at"),
        *[raw(n).alias(f"__raw_{n}") for n in TYPED_FEED_COLUMNS],
    )
    mismatch = F.lit(False)
    for n in TYPED_FEED_COLUMNS:
        mismatch = mismatch | (F.col(f"__raw_{n}").isNotNull() & F.col(PARSED_NAME[n]).isNull())
    checks = row_rule_checks(mismatch)
    return staged.select(
        *SILVER_COLUMNS, *LINEAGE_COLUMNS,
        *[checks[r].alias(f"rule_{r}") for r in ROW_RULES],
    )


def failure_reasons() -> Column:
    """Names of the failed row rules, in rule order, over ``rule_*`` columns."""
    return F.array_compact(F.array(*[F.when(F.col(f"rule_{r}"), F.lit(r)) for r in ROW_RULES]))


def select_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, as ``columns``.

    The rows are emitted by a generator (``inline`` of a zero- or
    one-element array) rather than a filter: the optimizer pushes a filter
    below the projections that compute its inputs, which would parse every
    value twice when the condition depends on parsed columns.
    """
    row = F.struct(*[F.col(c) for c in columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType
    kept = F.when(condition, F.array(row)).otherwise(F.array().cast(ArrayType(row_type)))
    return df.select(F.inline(kept))


def rows_with_reasons(feed: DataFrame) -> DataFrame:
    """Cleaned rows with ``source_file`` and ``reasons``, the names of the row rules
    that each one fails."""
    return clean_with_rule_checks(feed).select(*SILVER_COLUMNS, "source_file", failure_reasons().alias("reasons"))


def split_quarantine(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned rows into (accepted, quarantined). Quarantined rows keep
    the 26 cleaned columns, ``source_file`` and ``reasons``; together the two
    hold every input row exactly once."""
    checked = rows_with_reasons(feed)
    failed = F.size("reasons") > 0
    accepted = select_where(checked, ~failed, [*SILVER_COLUMNS, "source_file"])
    quarantined = select_where(checked, failed, [*SILVER_COLUMNS, "source_file", "reasons"])
    return accepted, quarantined
