"""Analysis jobs against brute-force recomputations in pandas and numpy."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata

import numpy as np
import pandas as pd
import pytest

from vitalstat.operators import analysis as an
from vitalstat.operators import forecast as fc
from vitalstat.operators import series as se
from vitalstat.plans import analysis, daily


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


@pytest.fixture(scope="module")
def dedup(spark, tables):
    return daily.resolve_duplicates(spark, tables).toPandas()


def close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))


def num(s):
    return s.where(~s.isna(), np.nan).astype(float)


def test_mortality_outcome(spark, tables, dedup):
    got = {r["country_code"]: r for r in analysis.mortality_outcome(spark, tables).collect()}
    rows = dedup[(dedup.observation_date >= dt.date(2020, 1, 1)) & (dedup.observation_date <= dt.date(2022, 12, 31))]
    assert set(got) == set(rows.country_code)
    for code, g in rows.groupby("country_code"):
        deaths = num(g.new_deaths).fillna(0).sum()
        with_pop = g[g.population.notna()].sort_values("observation_date")
        pop = None if with_pop.empty else int(with_pop.population.iloc[-1])
        r = got[code]
        assert close(r["deaths"], deaths) and r["population"] == pop
        assert r["days_reported"] == int(num(g.new_deaths).notna().sum())
        want = deaths * 1e6 / pop if pop and pop > 0 else None
        assert close(r["deaths_per_million"], want)


def test_monthly_totals(spark, tables, dedup):
    got = {(r["country_code"], r["month"]): r for r in analysis.monthly_country_totals(spark, tables).collect()}
    dedup = dedup.assign(month=[d.replace(day=1) for d in dedup.observation_date])
    assert len(got) == dedup.groupby(["country_code", "month"]).ngroups
    for (code, month), g in dedup.groupby(["country_code", "month"]):
        r = got[(code, month)]
        assert close(r["new_cases"], num(g.new_cases).fillna(0).sum()) and r["days_reported"] == len(g)
        valid = g[num(g.total_deaths).notna()].sort_values("observation_date")
        assert close(r["month_end_total_deaths"], None if valid.empty else float(valid.total_deaths.iloc[-1]))


def test_peaks_and_gaps(spark, tables, dedup):
    peaks = {r["country_code"]: r for r in analysis.peak_wave(spark, tables).collect()}
    gaps = {r["country_code"]: r for r in analysis.date_gap_report(spark, tables).collect()}
    for code, g in dedup.groupby("country_code"):
        v = g[num(g.new_cases_smoothed).notna()].sort_values(["new_cases_smoothed", "observation_date"], ascending=[False, True])
        if not v.empty:
            assert peaks[code]["peak_cases_date"] == v.observation_date.iloc[0]
        days = sorted(g.observation_date)
        span = (days[-1] - days[0]).days + 1
        longest = max([(b - a).days - 1 for a, b in zip(days, days[1:])] + [0])
        r = gaps[code]
        assert (r["days_present"], r["days_missing"], r["longest_gap_days"]) == (len(days), span - len(days), longest)


def test_consistency_checks(spark, tables, dedup):
    got = {(r["country_code"], r["observation_date"], r["measure"]) for r in analysis.cumulative_consistency_check(spark, tables).collect()}
    want = set()
    by_key = {(r.country_code, r.observation_date): r for r in dedup.itertuples()}
    for (code, day), r in by_key.items():
        prev = by_key.get((code, day - dt.timedelta(days=1)))
        if prev is None:
            continue
        for measure, new, total in (("cases", "new_cases", "total_cases"), ("deaths", "new_deaths", "total_deaths")):
            vals = [getattr(prev, total), getattr(r, total), getattr(r, new)]
            if all(v is not None and not math.isnan(v) for v in vals) and vals[1] - vals[0] != vals[2]:
                want.add((code, day, measure))
    assert got == want
    smooth = {(r["country_code"], r["observation_date"]) for r in analysis.smoothed_consistency_check(spark, tables).collect()}
    want = set()
    for (code, day), r in by_key.items():
        week = [by_key.get((code, day - dt.timedelta(days=k))) for k in range(7)]
        vals = [w.new_cases if w is not None else None for w in week]
        if all(v is not None and not math.isnan(v) for v in vals) and r.new_cases_smoothed is not None \
                and not math.isnan(r.new_cases_smoothed) and abs(r.new_cases_smoothed - sum(vals) / 7) > 0.001:
            want.add((code, day))
    assert smooth == want


def test_corrections(spark, tables, dedup):
    got = {(r["country_code"], r["measure"]): r for r in analysis.correction_events(spark, tables).collect()}
    want = {}
    for measure, col in (("cases", "new_cases"), ("deaths", "new_deaths")):
        neg = dedup[num(dedup[col]) < 0]
        for code, g in neg.groupby("country_code"):
            want[(code, measure)] = (len(g), float(-num(g[col]).sum()))
    assert set(got) == set(want)
    for k, (n, total) in want.items():
        assert got[k]["correction_days"] == n and close(got[k]["corrected_total"], total)


def test_align_annual_is_an_as_of_join(spark, tables):
    values = an.indicator_values(analysis.indicator_upsert(spark, tables), analysis.silver_gdp(spark, tables)).toPandas()
    got = {(r["country_code"], r["year"], r["indicator_code"], r["dim1"]): (r["value"], r["value_year"])
           for r in analysis.align_annual(spark, tables).collect()}
    want = {}
    for (code, ind, dim1), g in values.groupby(["country_code", "indicator_code", "dim1"], dropna=False):
        dim1 = None if isinstance(dim1, float) and math.isnan(dim1) else dim1
        for year in range(2020, 2025):
            before = g[g.year <= year].sort_values("year")
            if not before.empty:
                want[(code, year, ind, dim1)] = (before.value.iloc[-1], int(before.year.iloc[-1]))
    assert got.keys() == want.keys()
    assert all(close(got[k][0], want[k][0]) and got[k][1] == want[k][1] for k in want)


@pytest.fixture(scope="module")
def gold(spark, tables):
    return analysis.gold_country(spark, tables).toPandas()


def test_bands_and_statistics(spark, tables, gold):
    usable = gold[num(gold.gdp_per_capita).notna() & num(gold.deaths_per_million).notna()].sort_values(
        ["gdp_per_capita", "country_code"])
    bands = {r["band"]: r for r in an.outcome_by_band(spark.createDataFrame(gold)).collect()}
    sizes = [len(b) for b in np.array_split(np.arange(len(usable)), 4)] if len(usable) else []
    assert [bands[b]["countries"] for b in sorted(bands)] == [s for s in sizes if s]
    corr = {r["variable"]: r for r in analysis.correlations(spark, tables).collect()}
    for var in an.CORRELATED_VARIABLES:
        pair = gold[num(gold[var]).notna() & num(gold.deaths_per_million).notna()]
        assert corr[var]["n"] == len(pair)
        if len(pair) >= 3 and pair[var].std() > 0 and pair.deaths_per_million.std() > 0:
            assert close(corr[var]["pearson"], pair[var].corr(pair.deaths_per_million))
            assert close(corr[var]["spearman"], pair[var].rank().corr(pair.deaths_per_million.rank()))
    fit = {r["term"]: r for r in analysis.outcome_regression(spark, tables).collect()}
    rows = gold[num(gold.deaths_per_million).notna() & num(gold.gdp_per_capita).notna() & num(gold.hospital_beds_per_10k).notna()]
    if len(rows) >= 4:
        x = np.column_stack([np.ones(len(rows)), rows.gdp_per_capita / 1000, rows.hospital_beds_per_10k])
        coef, *_ = np.linalg.lstsq(x, rows.deaths_per_million.to_numpy(float), rcond=None)
        assert np.allclose([fit[t]["coefficient"] for t in ("intercept", "gdp_per_capita_thousands", "hospital_beds_per_10k")],
                           coef, rtol=1e-6, atol=1e-6)


def test_clusters_are_stable(spark, tables):
    clusters = analysis.country_clusters(spark, tables).toPandas()
    gold = analysis.gold_country(spark, tables).toPandas()
    rows = gold[(num(gold.gdp_per_capita) > 0) & num(gold.hospital_beds_per_10k).notna() & num(gold.deaths_per_million).notna()]
    feats = np.column_stack([np.log(rows.gdp_per_capita), rows.hospital_beds_per_10k, rows.deaths_per_million]).astype(float)
    sd = feats.std(axis=0)
    feats = np.where(sd > 0, (feats - feats.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    label = dict(zip(clusters.country_code, clusters.cluster))
    labels = np.array([label[c] for c in rows.country_code])
    if len(rows) >= 4:
        assert set(labels) == {0, 1, 2, 3}
    means = {k: feats[labels == k].mean(axis=0) for k in set(labels)}
    for f, k in zip(feats, labels):
        own = ((f - means[k]) ** 2).sum()
        assert all(own <= ((f - m) ** 2).sum() + 1e-9 for m in means.values())


def test_forecast_beats_repeating_last_value(spark, tables, dedup):
    series = dedup[num(dedup.new_cases_smoothed).notna()]
    model_err, naive_err = [], []
    for _, g in series.groupby("country_code"):
        g = g.sort_values("observation_date")
        values = g.new_cases_smoothed.to_numpy(float)
        days = np.array([d.toordinal() for d in g.observation_date])
        if len(values) < 56:
            continue
        train, held = values[:-14], values[-14:]
        model_err += list(np.abs(fc.forecast_series(train, days[:-14], 14) - held))
        naive_err += list(np.abs(max(train[-1], 0) - held))
    if model_err:
        assert np.mean(model_err) <= np.mean(naive_err)
    out = analysis.case_forecast(spark, tables).toPandas()
    assert (out.predicted >= 0).all() and np.isfinite(out.predicted).all()
    assert (out.groupby("country_code").size() == 14).all()


def test_approximations_within_stated_bounds(spark, tables, dedup):
    valid = daily.valid_daily(spark, tables).toPandas()
    est = {r["source_file"]: r["approx_keys"] for r in daily.approx_distinct_keys(spark, tables).collect()}
    exact = valid.drop_duplicates(["source_file", "country_code", "observation_date"]).groupby("source_file").size()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.1 * n
    assert abs(est["*"] - len(set(zip(valid.country_code, valid.observation_date)))) <= 0.1 * len(valid)
    dims = analysis.country_dimension(spark, tables).toPandas()
    cont = dict(zip(dims.country_code, dims.continent))
    q = analysis.approx_quantiles(spark, tables).toPandas()
    vals = dedup.assign(continent=dedup.country_code.map(cont))
    vals = vals[vals.continent.notna() & num(vals.new_cases_per_million).notna()]
    for r in q.itertuples():
        xs = np.sort(vals[vals.continent == r.continent].new_cases_per_million.to_numpy(float))
        n = len(xs)
        assert r.n == n
        ranks = np.nonzero(xs == r.value)[0] + 1
        assert any(abs(k - math.ceil(r.p * n)) <= 0.01 * n for k in ranks)


def test_name_variants_and_crosswalk(spark, tables):
    valid = daily.valid_daily(spark, tables).select("country_code", "country_name").toPandas()
    valid = valid[valid.country_name.notna()]
    got = {r["country_code"]: r for r in analysis.name_variants(spark, tables).collect()}
    for code, g in valid.groupby("country_code"):
        names = set(g.country_name)
        if len(names) > 1:
            nfc = g.country_name.map(lambda s: unicodedata.normalize("NFC", s))
            counts = nfc.value_counts()
            best = sorted(counts[counts == counts.max()].index)[0]
            r = got[code]
            assert (r["variant_count"], r["nfc_variant_count"], r["canonical_name"]) == (len(names), nfc.nunique(), best)
        else:
            assert code not in got
    assert analysis.code_crosswalk(spark, tables).filter("match_count = 1 AND daily_code IS NULL").count() == 0


def test_income_groups(spark, tables, gold):
    got = {r["income_group"]: r for r in analysis.income_group_outcomes(spark, tables).collect()}
    usable = gold[gold.income_group.notna() & num(gold.deaths_per_million).notna()]
    assert set(got) == set(usable.income_group)
    for group, g in usable.groupby("income_group"):
        r = got[group]
        assert r["countries"] == len(g)
        assert close(r["deaths_per_million_median"], float(np.median(g.deaths_per_million)))
