"""Batches above a booth's yearly hours moved to other booths validated for their label.

Planned batches are summed per year, label and booth first. What is left of a
year has a row per cell of the label-by-booth share matrix, however many
plan lines there are, and years are levelled side by side.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyplan.operators.formulation import VALIDATED_ONLY

#: Loads that differ by less are equal.
SAME = 1e-12


def level(batches: np.ndarray, hours: np.ndarray, capacity: np.ndarray, is_open: np.ndarray) -> np.ndarray:
    """``batches`` (labels by booths) after levelling; ``hours`` are per batch, ``capacity`` per booth and year."""
    label, booth = np.indices(batches.shape).reshape(2, -1)
    return level_cells(label, booth, batches.ravel(), hours[label], capacity[booth], is_open.ravel()).reshape(batches.shape)


def level_cells(label: np.ndarray, booth: np.ndarray, batches: np.ndarray, hours: np.ndarray, capacity: np.ndarray,
                is_open: np.ndarray) -> np.ndarray:
    """``batches`` of label and booth numbers after levelling; ``hours`` are per batch, ``capacity`` per booth and year.

    A booth above its hours gives batches to the open booth that is left with the lowest load, as long as that load
    stays below its own. Every move makes the higher of two loads lower, so the moves come to an end. A booth is only
    compared with those open to its labels, and the fullest come first.
    """
    batches, hours = batches.copy(), np.nan_to_num(hours)
    share = np.where(capacity > 0, hours / np.where(capacity > 0, capacity, 1), 0)
    cells = np.flatnonzero((hours > 0) & (batches >= 0) & (capacity > 0) & is_open)
    of_label, of_booth = _members(label, cells), _members(booth, cells)
    moved = True
    while moved:
        moved, load = False, np.bincount(booth, batches * share)
        for full in np.argsort(-load):
            if load[full] <= 1:
                break
            moved |= _relieve(full, load, batches, share, booth, *_exchanges(of_booth(full), label, of_label))
    return batches


def _members(group: np.ndarray, cells: np.ndarray) -> Callable[[int], np.ndarray]:
    """Which of ``cells`` belong to a group."""
    ordered = cells[np.argsort(group[cells], kind="stable")]
    ends = np.searchsorted(group[ordered], np.arange(group.max(initial=-1) + 2))
    return lambda number: ordered[ends[number]:ends[number + 1]]


def _exchanges(own: np.ndarray, label: np.ndarray, of_label: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of a booth beside each cell of the same label, its own included."""
    others = [of_label(number) for number in label[own]]
    return np.repeat(own, [len(other) for other in others]), np.concatenate([own[:0], *others])


def _relieve(full: int, load: np.ndarray, batches: np.ndarray, share: np.ndarray, booth: np.ndarray, gives: np.ndarray,
             takes: np.ndarray) -> bool:
    """Move batches from cells ``gives`` of a full booth to ``takes`` while that helps; whether any moved."""
    gives, takes = gives[gives != takes], takes[gives != takes]
    moved = False
    while load[full] > 1 and len(gives):
        after = np.where(batches[gives] > 0, load[booth[takes]] + share[takes], np.inf)
        best = np.argmin(after)
        if not after[best] < load[full] - SAME:
            break
        give, take = gives[best], takes[best]
        until_even = np.ceil((load[full] - after[best]) / (share[give] + share[take]) - SAME)
        most = int(max(1, min(batches[give], np.ceil((load[full] - 1) / share[give]), until_even)))
        batches[give] -= most
        batches[take] += most
        load[full] -= most * share[give]
        load[booth[take]] += most * share[take]
        moved = True
    return moved


def _level_year(cells: pd.DataFrame) -> pd.DataFrame:
    number = lambda column: pd.factorize(cells[column])[0]
    value = lambda column: cells[column].to_numpy(float, na_value=np.nan)
    found = level_cells(number("label"), number("booth"), cells["planned_batches"].to_numpy(), value("batch_hours"),
                        np.nan_to_num(value("hours_per_year")), cells["is_open"].to_numpy(bool))
    return cells[["year", "label", "booth", "planned_batches"]].assign(levelled_batches=found)


def booth_levelling(allocated: DataFrame, share_cells: DataFrame, label_hours: DataFrame, booth_hours: DataFrame) -> DataFrame:
    """Planned and levelled batches per year, label and booth.

    ``allocated`` has the planned lines, ``share_cells`` the matrix (``label``, ``booth``, ``cell``). A booth is open to a
    label with a share above 0 or the mark of a validated booth. Sums below 0, labels without batch hours and booths
    without yearly hours keep their batches.
    """
    planned = allocated.filter(F.col("booth").isNotNull()).groupBy("year", "label", "booth").agg(
        F.sum("allocated_batches").alias("planned"))
    is_open = (F.trim("cell") == VALIDATED_ONLY) | (F.expr("try_cast(cell AS double)") > 0)
    cells = share_cells.filter(is_open).select("label", "booth").distinct()
    grid = planned.select("year", "label").distinct().join(cells, "label").withColumn("is_open", F.lit(True))
    batch_hours = F.col("fixed_hours") + F.col("variable_hours") * F.col("weighed_lot")
    full = (grid.join(planned, ["year", "label", "booth"], "full")
            .join(label_hours.select("label", batch_hours.alias("batch_hours")), "label", "left")
            .join(booth_hours, "booth", "left"))
    return full.select("year", "label", "booth", F.coalesce("planned", F.lit(0)).alias("planned_batches"),
                       F.coalesce("is_open", F.lit(False)).alias("is_open"), "batch_hours", "hours_per_year").groupBy("year").applyInPandas(
        _level_year, "year int, label string, booth string, planned_batches long, levelled_batches long").filter(
        "planned_batches <> 0 or levelled_batches <> 0")
