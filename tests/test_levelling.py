"""Batches moved off full booths: nothing is lost, and no full booth keeps a batch that another could take."""

import numpy as np
import pytest

from supplyplan.operators import levelling


def loads(batches, hours, capacity):
    return np.array([sum(n * h for n, h in zip(column, hours) if h == h) / c if c > 0 else 0 for column, c in zip(batches.T, capacity)])


@pytest.mark.parametrize("seed", range(40))
def test_laws_hold_for_random_years(seed):
    draw = np.random.default_rng(seed)
    labels, booths = draw.integers(1, 12), draw.integers(1, 6)
    is_open = draw.random((labels, booths)) < 0.6
    planned = np.where(is_open & (draw.random((labels, booths)) < 0.7), draw.integers(-3, 400, (labels, booths)), 0)
    hours = np.where(draw.random(labels) < 0.2, np.nan, draw.integers(0, 9, labels) + draw.random(labels))
    capacity = np.where(draw.random(booths) < 0.2, 0, draw.integers(300, 4000, booths)).astype(float)
    levelled = levelling.level(planned, hours, capacity, is_open)
    before, after = loads(planned, hours, capacity), loads(levelled, hours, capacity)
    assert (levelled.sum(axis=1) == planned.sum(axis=1)).all()
    fixed = (planned < 0) | ~(np.nan_to_num(hours) > 0)[:, None] | (capacity <= 0)
    assert (levelled[fixed] == planned[fixed]).all() and (levelled >= np.minimum(planned, 0)).all()
    if (before <= 1).all():
        assert (levelled == planned).all()
    for booth in np.flatnonzero(after > 1):
        for label in np.flatnonzero((levelled[:, booth] > 0) & ~fixed[:, booth]):
            for other in np.flatnonzero(is_open[label] & ~fixed[label]):
                assert other == booth or after[other] + hours[label] / capacity[other] >= after[booth] - 1e-9


def test_laws_hold_for_a_year_of_many_labels_and_booths():
    draw = np.random.default_rng(7)
    labels, booths, each = 3000, 400, 5
    label, booth = np.repeat(np.arange(labels), each), np.concatenate([draw.choice(booths, each, replace=False) for _ in range(labels)])
    planned, hours, capacity = draw.integers(0, 200, labels * each), draw.uniform(5, 30, labels)[label], draw.integers(20000, 200000, booths)[booth]
    levelled = levelling.level_cells(label, booth, planned, hours, capacity, np.ones(labels * each, bool))
    assert (np.bincount(label, levelled) == np.bincount(label, planned)).all() and (levelled >= 0).all() and (levelled != planned).any()
    load = np.bincount(booth, levelled * hours / capacity)
    lowest = (load[booth] + hours / capacity).reshape(labels, each)
    for at in np.flatnonzero((load[booth] > 1) & (levelled > 0)):
        others = np.delete(lowest[label[at]], at % each)
        assert others.min() >= load[booth[at]] - 1e-9


def test_batches_move_to_a_validated_booth(spark):
    allocated = spark.createDataFrame([(2026, "L", "B1", 90), (2026, "L", "B1", 30), (2027, "L", "B1", 50), (2026, "M", "B1", 5),
                                       (2026, None, None, 7)], "year int, label string, booth string, allocated_batches long")
    cells = spark.createDataFrame([("L", "B1", "1"), ("L", "B2", " V "), ("L", "B3", None), ("L", "B4", "0"), ("L", "B5", "V"),
                                   ("M", "B1", "1")], "label string, booth string, cell string")
    hours = spark.createDataFrame([("L", 1.0, 0.5, 2.0), ("M", None, 0.5, 2.0)],
                                  "label string, fixed_hours double, variable_hours double, weighed_lot double")
    booths = spark.createDataFrame([("B1", 200.0), ("B2", 1000.0), ("B3", 500.0), ("B4", 500.0), ("B5", None)],
                                   "booth string, hours_per_year double")
    found = levelling.booth_levelling(allocated, cells, hours, booths)
    assert {tuple(row) for row in found.collect()} == {
        (2026, "L", "B1", 120, 100), (2026, "L", "B2", 0, 20), (2027, "L", "B1", 50, 50), (2026, "M", "B1", 5, 5)}
