"""The bill of materials as a graph: cycles, layers, and requirements rounded once per material.

Steps that follow BOM lines run on the driver, one distributed join each, and
write what they found to the checkpoint folder. Their number is the depth of
the bill, or the length of its cycles; nothing is kept per path.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from supplyplan.functions.exprs import to_double
from supplyplan.operators import bom
from supplyplan.session import materialize

#: Steps after which a walk down the bill is first searched for cycles.
FIRST_CYCLE_CHECK = 16


class BomCycle(RuntimeError):
    """Requirements can't be computed, because materials contain themselves."""

    def __init__(self, materials: list[str]):
        self.materials = materials
        super().__init__("bill of materials runs in a cycle through: " + ", ".join(materials))


def _counted(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    found = Observation()
    return materialize(rows.observe(found, F.count(F.lit(1)).alias("n")), name), found.get["n"]


def between_cycles(edges: DataFrame) -> tuple[DataFrame, int]:
    """The ``edges`` (``material``, ``component``, distinct) on a cycle or on a way between two, and their number."""
    edges, count = _counted(edges, "bom-edges")
    while count:
        inner = edges.join(edges.select(F.col("component").alias("material")).distinct(), "material", "left_semi").join(
            edges.select(F.col("material").alias("component")).distinct(), "component", "left_semi")
        edges, left = _counted(inner.select("material", "component"), "bom-edges")
        if left == count:
            break
        count = left
    return edges, count


def cycle_groups(edges: DataFrame) -> DataFrame:
    """``material`` and ``cycle_id`` of the materials on cycles; those that contain each other share the smallest key.

    Every material takes on the smallest key of all that contain it. Those that keep their own key are the first of
    their group, and the materials with the same key that contain them are the rest of it. What is found leaves the
    graph, until none is left. Materials between two cycles may come out as a group of their own.
    """
    groups, (edges, count) = [], between_cycles(edges)
    while count:
        own = edges.select("material").union(edges.select("component")).distinct().withColumn("first", F.col("material"))
        labels, changed = materialize(own, "bom-labels"), 1
        while changed:
            passed = edges.join(labels, "material").groupBy(F.col("component").alias("material")).agg(F.min("first").alias("above"))
            changes = Observation()
            lower = F.coalesce(F.col("above") < F.col("first"), F.lit(False))
            labels = materialize(labels.join(passed, "material", "left").observe(changes, F.count_if(lower).alias("n")).select(
                "material", F.least("first", "above").alias("first")), "bom-labels")
            changed = changes.get["n"]
        # Only lines between materials with one key can lie on a cycle of their group.
        upward = materialize(edges.join(labels, "material").join(
            labels.select(F.col("material").alias("component"), F.col("first").alias("of")), "component").filter("first = of")
            .select("material", "component"), "bom-upward")
        reached, count = _counted(labels.filter("material = first"), "bom-group")
        group = reached
        while count:
            above = upward.join(reached.select(F.col("material").alias("component"), "first"), "component").select(
                "material", "first").distinct()
            reached, count = _counted(above.join(group, "material", "left_anti"), "bom-group")
            group = group.unionByName(reached)
        groups.append(materialize(group, "bom-groups"))
        done = groups[-1].select("material")
        edges, count = between_cycles(edges.join(done, "material", "left_anti").join(
            done.withColumnRenamed("material", "component"), "component", "left_anti").select("material", "component"))
    found = reduce(DataFrame.unionByName, groups) if groups else edges.select("material", F.col("component").alias("first"))
    return found.select("material", F.col("first").alias("cycle_id"))


def bom_defects(bom_lines: DataFrame, materials: DataFrame) -> DataFrame:
    """Lines that would break or falsify an explosion, one row per material, component and reason."""
    undefined = lambda name: F.col(name).isNull() | (F.col(name) == 0)
    lines = bom_lines.groupBy("material", "component").agg(
        F.bool_or(undefined("quantity")).alias("no_quantity"),
        F.bool_or(undefined("base_quantity") & ~F.col("fixed_indicator").eqNullSafe(bom.FIXED_QUANTITY)).alias("no_base"))
    groups = cycle_groups(lines.select("material", "component"))
    found = (lines.join(groups, "material", "left")
             .join(groups.select(F.col("material").alias("component"), F.col("cycle_id").alias("of")), "component", "left")
             .join(materials.select(F.col("material").alias("component"), F.lit(True).alias("known")), "component", "left"))
    reasons = {"cycle": F.col("cycle_id") == F.col("of"), "unknown_component": F.col("known").isNull(),
               "no_quantity": F.col("no_quantity"), "no_base_quantity": F.col("no_base")}
    listed = F.array_compact(F.array(*[F.when(holds, F.lit(reason)) for reason, holds in reasons.items()]))
    return found.select("material", "component", F.explode(listed).alias("reason"), "cycle_id").withColumn(
        "cycle_id", F.when(F.col("reason") == "cycle", F.col("cycle_id")))


def material_layers(planned: DataFrame, edges: DataFrame) -> DataFrame:
    """``component`` and ``layer``: the most BOM lines on any way down from a ``planned`` material.

    Each step goes down one line from all materials met in the step before. Ways that never end are searched for
    cycles; if there is one, :class:`BomCycle` names its materials.
    """
    steps, checked = [], FIRST_CYCLE_CHECK
    reached = planned.select("material").distinct()
    while True:
        below, count = _counted(edges.join(reached, "material", "left_semi").select("component").distinct(), "bom-layer")
        if not count:
            break
        steps.append(below.withColumn("layer", F.lit(len(steps) + 1)))
        reached = below.withColumnRenamed("component", "material")
        if len(steps) == checked:
            checked *= 2
            met = reduce(DataFrame.unionByName, steps).select(F.col("component").alias("material")).distinct()
            inside = edges.join(met, "material", "left_semi").select("material", "component")
            groups = cycle_groups(inside)
            on_cycle = inside.join(groups, "material").join(groups.select(
                F.col("material").alias("component"), F.col("cycle_id").alias("of")), "component").filter("cycle_id = of")
            named = [row[0] for row in on_cycle.select("material").distinct().orderBy("material").collect()]
            if named:
                raise BomCycle(named)
    found = reduce(DataFrame.unionByName, steps) if steps else edges.limit(0).select("component", F.lit(0).alias("layer"))
    return found.groupBy("component").agg(F.max("layer").alias("layer"))


def layered_requirements(top: DataFrame, bom_lines: DataFrame, lot_sizes: DataFrame) -> DataFrame:
    """Requirement of every material below the plan, summed over all its parents before it is rounded to lots once.

    A material is computed when all its parents are: layer by layer. Every BOM line is joined in one layer only.
    """
    seed = bom.lot_sized(bom.exploding(top))
    volumes = materialize(seed.groupBy("material").agg(
        F.sum(to_double(F.col("volume"))).alias("volume"), F.sum("orders").alias("orders")), "planned-volumes")
    lines = bom_lines.select(*bom.LINE_COLUMNS)
    layers = materialize(material_layers(volumes, materialize(lines.select("material", "component").distinct(), "bom-edges")),
                         "bom-layers")
    layered = materialize(lines.join(layers, "component"), "layered-lines")
    parents = lines.select(F.col("material").alias("component")).distinct().withColumn("has_bom", F.lit(True))
    details = materialize(layers.join(parents, "component", "left").join(lot_sizes.select(
        F.col("material").alias("component"), "plant_lot_size"), "component", "left"), "layered-materials")
    depth = layers.agg(F.max("layer")).first()[0] or 0
    done = []
    for layer in range(1, depth + 1):
        required = bom.component_requirements(volumes, layered.filter(F.col("layer") == layer)).groupBy("component").agg(
            F.sum("requirement").alias("requirement"))
        rows = details.filter(F.col("layer") == layer).join(required, "component", "left").withColumn(
            "requirement", F.coalesce("requirement", F.lit(0.0)))
        orders = F.when(F.col("has_bom"), bom.order_count(F.col("component"), F.col("requirement"), F.col("plant_lot_size")))
        done.append(materialize(rows.select(
            "component", "layer", F.col("has_bom").isNull().alias("is_leaf"), "requirement", orders.alias("orders"),
            (to_double(F.col("plant_lot_size")) * orders).alias("lot_sized_volume")), f"layer-{layer}"))
        volumes = volumes.unionByName(done[-1].filter("not is_leaf").select(
            F.col("component").alias("material"), F.col("lot_sized_volume").alias("volume"), "orders"))
    if done:
        return reduce(DataFrame.unionByName, done)
    return details.select("component", "layer", F.lit(True).alias("is_leaf"), *[
        F.lit(None).cast("double").alias(name) for name in ("requirement", "orders", "lot_sized_volume")])
