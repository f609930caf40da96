"""Next-day mean-temperature model, fitted per city.

Features of a day come only from the city's earlier observed rows: the latest non-null
mean (the persistence forecast), trailing 3-, 7- and 30-row averages, and the seasonal
position of the target date. Each city gets its own ridge-regularised linear model of the
change from the persistence forecast, whatever the length of its record, fitted
on its rows before the held-out window, so no prediction uses a row dated on or after its
own date. Features are window columns over the city partitioning; the fit runs per city
with ``applyInPandas``, whose input is bounded by one city's calendar.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_DAYS = 30
#: Pull towards the persistence forecast; a city overcomes it as far as its own rows support.
RIDGE = 30.0
FEATURES = ("last", "avg3", "avg7", "avg30", "season_sin", "season_cos")

OUTPUT_SCHEMA = "city string, date date, predicted_temp_mean_c double"


def model_inputs(staged: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Observed staged rows with leak-free features and the held-out flag."""
    obs = staged.where(~F.col("is_forecast")).select("city", "date", "temp_mean_c")
    w = Window.partitionBy("city").orderBy("date")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    y = F.col("temp_mean_c")
    phase = F.dayofyear("date") * F.lit(2 * math.pi / 365.25)
    return obs.select(
        "city", "date", y.alias("y"),
        F.last(y, ignorenulls=True).over(before).alias("last"),
        F.avg(y).over(w.rowsBetween(-3, -1)).alias("avg3"),
        F.avg(y).over(w.rowsBetween(-7, -1)).alias("avg7"),
        F.avg(y).over(w.rowsBetween(-30, -1)).alias("avg30"),
        F.sin(phase).alias("season_sin"),
        F.cos(phase).alias("season_cos"),
        (F.col("date") > F.date_sub(F.max("date").over(Window.partitionBy("city")), holdout_days)).alias(
            "held_out"
        ),
    )


def _changes(features: pd.DataFrame) -> np.ndarray:
    """The features as differences from the latest mean, with a constant."""
    averages = features[["avg3", "avg7", "avg30"]].sub(features["last"], axis=0)
    return np.column_stack([np.ones(len(features)), averages, features[["season_sin", "season_cos"]]]).astype(float)


def _fit_predict(pdf: pd.DataFrame) -> pd.DataFrame:
    target = pdf[pdf["held_out"] & pdf["y"].notna() & pdf["last"].notna()]
    if target.empty:
        return pd.DataFrame({"city": [], "date": [], "predicted_temp_mean_c": []})
    cols = list(FEATURES)
    train = pdf[~pdf["held_out"] & pdf["y"].notna()].dropna(subset=cols)
    feats = target[cols].copy()
    for c in ("avg3", "avg7", "avg30"):
        feats[c] = feats[c].fillna(feats["last"])
    x, change = _changes(train[cols]), (train["y"] - train["last"]).to_numpy(dtype=float)
    beta = np.linalg.solve(x.T @ x + RIDGE * np.eye(x.shape[1]), x.T @ change)
    pred = feats["last"].to_numpy(dtype=float) + _changes(feats) @ beta
    return pd.DataFrame(
        {"city": target["city"].to_numpy(), "date": target["date"].to_numpy(), "predicted_temp_mean_c": pred}
    )


def predict_next_day(staged: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """One prediction per held-out observed day with a known mean and an earlier one."""
    inputs = model_inputs(staged, holdout_days)
    return inputs.groupBy("city").applyInPandas(_fit_predict, OUTPUT_SCHEMA)


def persistence_baseline(staged: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """The latest earlier non-null observed mean, for the same rows as the model."""
    inputs = model_inputs(staged, holdout_days)
    return inputs.where(F.col("held_out") & F.col("y").isNotNull() & F.col("last").isNotNull()).select(
        "city", "date", F.col("y").alias("observed"), F.col("last").alias("persistence")
    )
