"""Short-term forecasts of each country's smoothed daily cases.

Each country's series holds at most one row per day, so the per-country
group handed to pandas is bounded by the length of the calendar, not by data
volume. Per country, a damped local trend competes with repeating the last
level in rolling backtests on the country's own history; the trend is used
only when it wins clearly and consistently.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalstat.functions.parse import is_number

FORECAST_SCHEMA = "country_code string, forecast_date date, predicted double"


def _damped_trend(values: np.ndarray, horizon: int, window: int, phi: float) -> np.ndarray:
    tail = values[-window:]
    x = np.arange(len(tail), dtype=float)
    slope = np.polyfit(x, tail, 1)[0] if len(tail) >= 2 else 0.0
    steps = np.cumsum(phi ** np.arange(1, horizon + 1))
    return np.maximum(values[-1] + slope * steps, 0.0)


def _naive(values: np.ndarray, horizon: int) -> np.ndarray:
    return np.full(horizon, max(values[-1], 0.0))


TRENDS = [(w, phi) for w in (7, 14, 28) for phi in (0.5, 0.8, 0.9)]


def _backtest(values: np.ndarray, horizon: int, predict, origins: int) -> list[tuple[float, float]]:
    """(model error, last-value error) at rolling origins one week apart."""
    out = []
    for k in range(origins):
        end = len(values) - 7 * k - horizon
        if end < 28:
            break
        held = values[end:end + horizon]
        out.append((
            float(np.mean(np.abs(predict(values[:end]) - held))),
            float(np.mean(np.abs(_naive(values[:end], horizon) - held))),
        ))
    return out


def forecast_series(
    values: np.ndarray, days: np.ndarray, horizon: int, origins: int = 8,
    max_tail_span: int = 60, margin: float = 0.9, win_share: float = 0.75,
) -> np.ndarray:
    """Forecast ``horizon`` steps of one series (``days`` are day numbers).

    The last level is repeated unless a damped local trend is clearly and
    consistently better on the series' own history: the latest 28 values
    must lie within ``max_tail_span`` days (a trend over a sparse tail means
    little), and over up to ``origins`` rolling backtests the trend's mean
    error must be at most ``margin`` times that of the last level, winning
    at least ``win_share`` of them.
    """
    best, best_err = None, None
    dense = len(days) >= 28 and days[-1] - days[-28] <= max_tail_span
    if dense:
        for window, phi in TRENDS:
            scores = _backtest(values, horizon, lambda v: _damped_trend(v, horizon, window, phi), origins)
            if not scores:
                continue
            model = np.mean([m for m, _ in scores])
            naive = np.mean([n for _, n in scores])
            wins = sum(m < n for m, n in scores)
            if model <= margin * naive and wins >= win_share * len(scores) and (best_err is None or model < best_err):
                best, best_err = (window, phi), model
    out = _naive(values, horizon) if best is None else _damped_trend(values, horizon, *best)
    return np.where(np.isfinite(out), out, max(values[-1], 0.0))


def case_forecast(daily: DataFrame, horizon: int = 14, min_days: int = 56) -> DataFrame:
    """``horizon`` daily forecasts of smoothed cases per country with at least
    ``min_days`` valid smoothed values, starting the day after the last one."""
    series = daily.filter(is_number("new_cases_smoothed")).select(
        "country_code", "observation_date", "new_cases_smoothed"
    )
    counts = series.groupBy("country_code").agg(F.count(F.lit(1)).alias("__n"))
    eligible = series.join(counts.filter(F.col("__n") >= min_days).select("country_code"), "country_code", "left_semi")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("observation_date")
        values = pdf["new_cases_smoothed"].to_numpy(dtype=float)
        days = np.array([d.toordinal() for d in pdf["observation_date"]])
        last: dt.date = pdf["observation_date"].iloc[-1]
        finite = np.isfinite(values)
        predicted = forecast_series(values[finite], days[finite], horizon) if finite.any() else np.zeros(horizon)
        return pd.DataFrame(
            {
                "country_code": pdf["country_code"].iloc[0],
                "forecast_date": [last + dt.timedelta(days=h) for h in range(1, horizon + 1)],
                "predicted": predicted,
            }
        )

    return eligible.groupBy("country_code").applyInPandas(run, FORECAST_SCHEMA)
