"""Half-lives of fitness and fatigue that explain an athlete's own race form best."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake import config as cfg
from wattlake.config import ATHLETE
from wattlake.operators.features import training_rows

SLOW = np.arange(21, 61)
FAST = np.arange(1, 21)
LEAST_DAYS = 5  # with a target
TARGET = "target_race_ef"
RESULT = f"{ATHLETE} long, n long, slow_half_life int, fast_half_life int, r2 double, r2_standard double"


def means_of_day_before(load: np.ndarray, half_lives: np.ndarray) -> np.ndarray:
    """Exponentially weighted means up to the day before each day, a column per half-life; 0 on the first day."""
    decay = 0.5 ** (1 / half_lives)
    means = np.zeros((len(load), len(half_lives)))
    today = np.full(len(half_lives), load[0])
    for day, value in enumerate(load[:-1], 1):
        today = decay * today + (1 - decay) * value
        means[day] = today
    return means


def explained(slow: np.ndarray, fast: np.ndarray, target: np.ndarray) -> np.ndarray:
    """R² of the least-squares fit of the target on each slow and each fast column, with an intercept."""
    def unit(columns: np.ndarray, size: np.ndarray) -> np.ndarray:
        length = np.linalg.norm(columns, axis=0)
        return np.where(length > 1e-9 * size, columns / np.where(length > 0, length, 1), 0)  # 0: nothing of its own

    y = target - target.mean()
    size = np.linalg.norm(fast, axis=0)
    fast = fast - fast.mean(0)
    found = np.empty((slow.shape[1], fast.shape[1]))
    for i, column in enumerate(slow.T):
        first = unit((column - column.mean())[:, None], np.linalg.norm(column))
        rest = unit(fast - first @ (first.T @ fast), size)
        found[i] = (first.T @ y)**2 + (rest.T @ y)**2
    return found / (y @ y)


def best_half_lives(days: pd.DataFrame) -> pd.DataFrame:
    """One athlete's row; none with too few targets."""
    days = days.sort_values("day")
    known = days[TARGET].notna().to_numpy()
    target = days[TARGET].to_numpy("float64")[known]
    row = {ATHLETE: days[ATHLETE].iloc[0], "n": len(target), "slow_half_life": None, "fast_half_life": None, "r2": None, "r2_standard": None}
    if len(target) >= LEAST_DAYS and target.min() < target.max():
        load = days["etrimp"].to_numpy("float64")
        r2 = explained(means_of_day_before(load, SLOW)[known], means_of_day_before(load, FAST)[known], target)
        slow, fast = np.unravel_index(r2.argmax(), r2.shape)
        standard = r2[SLOW == cfg.CTL_HALFLIFE, FAST == cfg.ATL_HALFLIFE][0]
        row |= {"slow_half_life": SLOW[slow], "fast_half_life": FAST[fast], "r2": r2.max(), "r2_standard": standard}
    return pd.DataFrame([row] if len(target) >= LEAST_DAYS else [], columns=list(row))


def personal_half_lives(calendar: DataFrame, targets: DataFrame) -> DataFrame:
    """Per athlete with at least five days of race form: the pair of half-lives with the highest R², and that of the usual pair.

    Every pair of whole days is tried. An athlete is one group of calendar days, which does not grow with the uploads
    of a day. Where all targets are equal there is nothing to explain, and the pair and both R² are NULL.
    """
    known = training_rows(targets, TARGET).select(ATHLETE, "day", F.col(TARGET).cast("double").alias(TARGET))
    days = calendar.select(ATHLETE, "day", "etrimp").join(known, [ATHLETE, "day"], "left")
    return days.groupBy(ATHLETE).applyInPandas(best_half_lives, RESULT)
