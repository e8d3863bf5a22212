"""Waves, lags, corrections and vintages against plain recomputation on made-up series."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from vitalstat.operators import analysis, vintages
from vitalstat.operators.daily import FEED_COLUMNS, valid_daily_rows
from vitalstat.operators.series import mortality_outcome
from vitalstat.operators.snapshots import resolve_duplicates

START = dt.date(2021, 1, 1)
DAILY = ("country_code string, observation_date date, new_cases double, new_deaths double, "
         "new_cases_smoothed double, new_deaths_smoothed double")


def made_up_days():
    """Three countries with waves, gaps, corrections, nulls, NaN and infinity."""
    pick = random.Random(4)
    rows = []
    for number, code in enumerate(("AAA", "BBB", "CCC")):
        for day in range(400):
            if pick.random() < 0.05:
                continue
            level = round(100 + 90 * math.sin(day / (12 + 4 * number)) + pick.random())
            later = round(100 + 90 * math.sin((day - 9) / (12 + 4 * number)))
            odd = pick.choice([None, math.nan, math.inf]) if pick.random() < 0.04 else None
            spoiled = pick.random() < 0.04
            cases = -float(pick.randrange(300)) if pick.random() < 0.1 else float(level)
            rows.append((code, START + dt.timedelta(day), odd if spoiled else cases, 1.0 if number < 2 else -1.0,
                         odd if spoiled else float(level), odd if spoiled else float(later)))
    return rows + [("DDD", START, None, None, None, None)]


def by_country(rows):
    found = defaultdict(dict)
    for code, day, *values in rows:
        found[code][day] = [v if v is not None and math.isfinite(v) else None for v in values]
    return found


def close(got, want):
    assert len(got) == len(want)
    for one, other in zip(sorted(got, key=repr), sorted(want, key=repr)):
        assert one[:2] == other[:2] and one[2:] == pytest.approx(other[2:], rel=1e-9), (one, other)


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame(made_up_days(), DAILY)


def test_corrections_use_up_the_latest_earlier_days(daily):
    want = []
    for code, days in by_country(made_up_days()).items():
        kept = {d: list(v[:2]) for d, v in days.items()}
        for c in (0, 1):
            order = [d for d in sorted(days) if days[d][c] is not None]
            for k, d in enumerate(order):
                debt, kept[d][c] = max(-days[d][c], 0), max(days[d][c], 0)
                for earlier in reversed(order[:k]):
                    paid = min(debt, kept[earlier][c])
                    kept[earlier][c] -= paid
                    debt -= paid
        want += [(code, d, *v) for d, v in kept.items()]
    got = vintages.corrected_daily_counts(daily).select("country_code", "observation_date", "corrected_cases", "corrected_deaths").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def files(spark):
    """Made-up snapshot files: late ones, repeated lines, odd values, months without a file."""
    pick, rows = random.Random(6), []
    for name, landed in (("b", (2021, 1, 20)), ("a", (2021, 1, 20)), ("c", (2021, 2, 3)), ("late", (2021, 2, 1)), ("d", (2021, 5, 31))):
        for day in range(25):
            for code in ("AAA", "BBB", "bad code"):
                if pick.random() < 0.7:
                    values = dict.fromkeys(FEED_COLUMNS) | {"code": code, "date": str(START + dt.timedelta(day)), "population": "1000",
                                                            "new_cases": pick.choice(["1.0", "7.0", "-2.0", "NaN", None]), "new_deaths": "1"}
                    rows += [(*values.values(), f"/x/{name}.csv", dt.datetime(*landed, 23, 30))] * pick.choice([1, 1, 2])
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS) + ", source_file string, file_modified_at timestamp")


def test_completeness_compares_reports_with_the_final_one(files):
    valid = valid_daily_rows(files)
    final = {(r.country_code, r.observation_date): r for r in resolve_duplicates(valid).collect()}
    want = defaultdict(lambda: [0, 0.0, 0.0])
    for name in {r.source_file for r in files.select("source_file").distinct().collect()}:
        for r in resolve_duplicates(valid.where(valid.source_file == name)).collect():
            last = final[r.country_code, r.observation_date]
            delay = (r.file_modified_at.date() - r.observation_date).days
            numbers = [v is not None and math.isfinite(v) for v in (r.new_cases, last.new_cases)]
            if last.source_file != name and delay >= 0 and all(numbers):
                for k, v in enumerate((1, r.new_cases, last.new_cases)):
                    want[delay][k] += v
    got = vintages.reporting_completeness(valid).collect()
    assert sorted(map(tuple, got)) == sorted((d, *v, v[1] / v[2] if v[2] > 0 else None) for d, v in want.items())


def test_every_vintage_knows_only_its_files(files):
    valid, want = valid_daily_rows(files), []
    for month in range(1, 6):
        known = valid.where(valid.file_modified_at < dt.datetime(2021, month + 1, 1))
        outcome = mortality_outcome(resolve_duplicates(known), dt.date(2020, 1, 1), dt.date(2024, 12, 31))
        want += [(dt.date(2021, month, 1), *r) for r in outcome.collect()]
    assert sorted(map(tuple, vintages.mortality_vintages(valid, files).collect())) == sorted(want)


def test_adjusted_mortality_is_free_of_age_and_beds(spark):
    pick = random.Random(9)
    groups = {"rich": 12, "poor": 4, "few": 3, "alike": 6}
    gold, ages = [], []
    for group, size in groups.items():
        for n in range(size):
            code, age = f"{group[0].upper()}{chr(65 + n)}X", 20.0 if group == "alike" else 20 + 30 * pick.random()
            gold.append((code, group, 500 * pick.random() + 3 * age, 80 * pick.random()))
            ages += [(code, START, 99.0), (code, START + dt.timedelta(1), age), (code, START + dt.timedelta(2), math.nan)]
    gold += [("NOG", None, 1.0, 1.0), ("NOB", "rich", 1.0, None), ("NAN", "rich", math.nan, 1.0)]
    got = analysis.capacity_adjusted_mortality(
        spark.createDataFrame(gold, "country_code string, income_group string, deaths_per_million double, hospital_beds_per_10k double"),
        spark.createDataFrame(ages, "country_code string, observation_date date, median_age double")).collect()
    assert len(got) == sum(groups.values())
    for group in groups:
        rows = [r for r in got if r.income_group == group]
        if group in ("few", "alike"):
            assert all(r.expected is None and r.adjusted is None for r in rows)
            continue
        y, design = np.array([r.deaths_per_million for r in rows]), np.array([(1, r.median_age, r.hospital_beds_per_10k) for r in rows])
        fitted = design @ np.linalg.lstsq(design, y, rcond=None)[0]
        assert np.allclose([r.expected for r in rows], fitted) and np.allclose([r.adjusted for r in rows], y - fitted + y.mean())
