"""Volume budget: seed volumes, lot sizing, bill-of-materials explosion, consolidation and order split.

The budget starts from three hand-kept volume sheets (packed goods, bulk
sourced to other sites, stock build), explodes them level by level through
the bill of materials, and rounds each intermediate material to whole lots
before the next level is computed. Because every level is summed and
rounded before the next one starts, the explosion cannot be written as one
multiplication along BOM paths: it is a loop over levels, each level one
distributed join and aggregation, with lineage cut by a reliable checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from supplyplan.functions.exprs import clean_key, snap, to_double
from supplyplan.session import materialize

DEFAULT_PLANT = "PL01"
DEFAULT_MAX_DEPTH = 20
# Volume sheets that seed the budget; only pack rows carry their own lot size.
TOP_LEVEL_KINDS = ("pack", "semi", "stock_build")
OWN_LOT_SIZE_KIND = "pack"
# Explode flag value that keeps a top-level row out of the explosion.
NO_EXPLODE = "N"
FIXED_QUANTITY = "X"
# Most order rows one task generates for a single requirement.
ORDER_CHUNK = 10_000
# BOM lines of one parent that stay together; more are dealt out in parts.
LINES_PER_PART = 100_000

LINE_COLUMNS = ["material", "component", "component_desc", "base_quantity", "quantity", "fixed_indicator", "scrap_pct"]
TOP_LEVEL_COLUMNS = ["plan_kind", "material", "description", "volume", "lot_size", "explode"]
LEVEL_COLUMNS = ["level", "component", "component_desc", "is_leaf", "requirement", "orders", "lot_sized_volume"]
CONSOLIDATED_COLUMNS = ["material", "description", "explode", "is_leaf", "volume", "orders", "lot_sized_volume",
                        "material_type", "group_code"]


class BomDepthExceeded(RuntimeError):
    """The explosion still had materials to explode after the allowed number of levels."""

    def __init__(self, max_depth: int, remaining: Sequence[str]):
        self.max_depth = max_depth
        self.remaining = list(remaining)
        super().__init__(
            f"bill of materials deeper than {max_depth} levels (a cycle?); materials still open: "
            + ", ".join(self.remaining)
        )


def plant_lot_sizes(material_plants: DataFrame, plant: str = DEFAULT_PLANT) -> DataFrame:
    """``(material, plant_lot_size)`` of one plant; repeated plant rows count once."""
    return (material_plants.filter(F.col("plant") == plant)
            .select("material", F.col("lot_size").alias("plant_lot_size"))
            .distinct())


def top_level_volumes(volume_plans: DataFrame, material_plants: DataFrame, plant: str = DEFAULT_PLANT,
                      kinds: Sequence[str] = TOP_LEVEL_KINDS) -> DataFrame:
    """Seed rows of the budget: keys cleaned, empty volumes dropped, lot size attached.

    Keys typed into the sheets lose all white space and are upper-cased.
    Pack rows keep their own lot size; the other sheets take the plant's lot
    size (null when the plant has none). Repeated sheet rows stay.
    """
    plans = (
        volume_plans.filter(F.col("plan_kind").isin(list(kinds)))
        .withColumn("material", clean_key(F.col("material")))
        .filter(F.col("volume").isNotNull() & (F.col("volume") != 0))
    )
    joined = plans.join(plant_lot_sizes(material_plants, plant), "material", "left")
    lot = F.when(F.col("plan_kind") == OWN_LOT_SIZE_KIND, F.col("lot_size")).otherwise(F.col("plant_lot_size"))
    return joined.select(
        "plan_kind", "material", "description", "volume", lot.cast("decimal(18,4)").alias("lot_size"), "explode",
    )


def order_count(material: Column, volume: Column, lot_size: Column) -> Column:
    """Orders for a volume: bulk (``H``) keys in tenths rounded up, others half to even.

    A null or zero lot size gives null.
    """
    ratio = F.try_divide(to_double(volume), to_double(lot_size))
    bulk = F.ceil(snap(ratio * F.lit(10.0))).cast("double") / F.lit(10.0)
    packed = F.rint(ratio)
    return (F.when(lot_size.isNull() | (lot_size == 0), F.lit(None).cast("double"))
            .when(material.startswith("H"), bulk)
            .otherwise(packed))


def lot_sized(df: DataFrame, material: str = "material", volume: str = "volume",
              lot_size: str = "lot_size") -> DataFrame:
    """Add ``orders`` and ``lot_sized_volume`` (lot size times orders, possibly 0)."""
    orders = order_count(F.col(material), F.col(volume), F.col(lot_size))
    return df.withColumn("orders", orders).withColumn(
        "lot_sized_volume", to_double(F.col(lot_size)) * F.col("orders"))


def lot_size_orders(top: DataFrame) -> DataFrame:
    """Seed rows rounded to whole lots."""
    return lot_sized(top).select("plan_kind", "material", "volume", "lot_size", "orders", "lot_sized_volume")


def exploding(top: DataFrame) -> DataFrame:
    """Seed rows that take part in the explosion: explode flag not ``N`` (null included)."""
    return top.filter(~F.col("explode").eqNullSafe(F.lit(NO_EXPLODE)))


def line_requirement(volume: Column, orders: Column) -> Column:
    """Requirement of one BOM line for a parent volume and order count.

    Proportional lines scale ``quantity`` (plus scrap) per ``base_quantity``;
    fixed lines need ``quantity`` once per order. A zero base gives null.
    """
    per_base = F.try_divide(
        to_double(F.col("quantity")) * (F.lit(1.0) + F.coalesce(to_double(F.col("scrap_pct")), F.lit(0.0)) / 100.0),
        to_double(F.col("base_quantity")),
    )
    return (F.when(F.col("fixed_indicator") == FIXED_QUANTITY, to_double(F.col("quantity")) * orders)
            .otherwise(per_base * volume))


def component_requirements(parents: DataFrame, bom: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One BOM level: requirement per component and description (plus ``carry`` keys).

    ``parents`` holds ``material``, ``volume`` (the volume the lines scale)
    and ``orders``. Every BOM line counts, repeated lines included; a line
    whose requirement is undefined adds nothing.

    A line's requirement is linear in the parent's volume (or order count),
    so parent rows are first summed per material (and ``carry`` keys): a
    material planned in many rows meets its BOM lines once, not once per row.
    Lines and parents that both name a ``part`` meet within it.
    """
    keys = ["material", "part"] if "part" in bom.columns else ["material"]
    lines = bom.select(*LINE_COLUMNS, *keys[1:])
    per_parent = parents.groupBy(*keys, *carry).agg(
        F.sum(to_double(F.col("volume"))).alias("volume"), F.sum(to_double(F.col("orders"))).alias("orders"))
    joined = per_parent.join(lines, keys, "inner")
    per_line = line_requirement(to_double(F.col("volume")), F.col("orders"))
    return (joined.groupBy("component", "component_desc", *carry)
            .agg(F.coalesce(F.sum(per_line), F.lit(0.0)).alias("requirement")))


def bom_parents(bom: DataFrame) -> DataFrame:
    """Materials that have BOM lines, and in how many ``parts`` these are dealt out."""
    parts = F.ceil(F.count(F.lit(1)) / F.lit(LINES_PER_PART)).cast("int")
    return bom.groupBy(F.col("material").alias("component")).agg(parts.alias("parts"))


def lines_by_parent(bom: DataFrame, with_bom: DataFrame) -> DataFrame:
    """BOM lines dealt out by parent and ``part`` and persisted; joins on both leave them where they are.

    ``with_bom`` holds the parts of every parent (:func:`bom_parents`), so
    that no task gets all lines of a parent with very many.
    """
    partitions = int(bom.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = with_bom.filter("parts > 1").withColumnRenamed("component", "material")
    part = F.coalesce(F.pmod(F.xxhash64(*LINE_COLUMNS), F.col("parts")).cast("int"), F.lit(0))
    dealt = bom.select(*LINE_COLUMNS).join(large, "material", "left").select(*LINE_COLUMNS, part.alias("part"))
    return dealt.repartition(partitions, "material", "part").persist(StorageLevel.MEMORY_AND_DISK)


def in_parts(parents: DataFrame) -> DataFrame:
    """Parents once for each of their ``parts``, to meet their BOM lines there."""
    return parents.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")


def explode_levels(top: DataFrame, bom: DataFrame, lot_sizes: DataFrame,
                   max_depth: int = DEFAULT_MAX_DEPTH, carry: Sequence[str] = ()) -> DataFrame:
    """Level-by-level explosion of the exploding seed rows.

    Level 1 scales the seed's raw volume. At each level, components without
    BOM lines are leaves; the others are rounded to whole lots with their
    plant lot size and become the next level's parents with the lot-sized
    volume (null as 0). ``carry`` names seed columns kept apart through the
    levels. Each level is computed once into the reliable checkpoint folder
    (its non-leaf count observed on the same write), so the plan of level n
    does not hold the n earlier joins. BOM lines are dealt out by parent, those
    of a large one in parts, and kept for all levels, so that only a level's
    parents move to them. Raises
    :class:`BomDepthExceeded` when level ``max_depth`` still has non-leaves.
    """
    with_bom = materialize(bom_parents(bom), "bom-parents")
    lines = lines_by_parent(bom, with_bom)
    try:
        return _explode_levels(top, lines, with_bom, lot_sizes, max_depth, carry)
    finally:
        lines.unpersist()


def _explode_levels(top: DataFrame, bom: DataFrame, with_bom: DataFrame, lot_sizes: DataFrame, max_depth: int,
                    carry: Sequence[str]) -> DataFrame:
    seed = lot_sized(exploding(top)).join(with_bom.withColumnRenamed("component", "material"), "material")
    parents = seed.select("material", "volume", "orders", "parts", *carry)
    # Like the parents, this lookup is the same at every level: computed once, not once per level.
    lots = materialize(lot_sizes.select(F.col("material").alias("component"), F.col("plant_lot_size")),
                       "bom-lot-sizes")
    levels: list[DataFrame] = []
    for level in range(1, max_depth + 1):
        req = component_requirements(in_parts(parents), bom, carry)
        req = req.join(with_bom, "component", "left").join(lots, "component", "left")
        is_leaf = F.col("parts").isNull()
        orders = order_count(F.col("component"), F.col("requirement"), F.col("plant_lot_size"))
        observed = Observation(f"bom-level-{level}")
        rows = req.select(
            F.lit(level).alias("level"), "component", "component_desc", is_leaf.alias("is_leaf"), "requirement",
            F.when(is_leaf, F.lit(None).cast("double")).otherwise(orders).alias("orders"),
            F.when(is_leaf, F.lit(None).cast("double"))
            .otherwise(to_double(F.col("plant_lot_size")) * orders).alias("lot_sized_volume"),
            "parts", *carry,
        ).observe(observed, F.count(F.when(~F.col("is_leaf"), 1)).alias("non_leaves"))
        rows = materialize(rows, f"bom-level-{level}")
        levels.append(rows.drop("parts"))
        if observed.get["non_leaves"] == 0:
            break
        non_leaves = rows.filter(~F.col("is_leaf"))
        parents = non_leaves.select(
            F.col("component").alias("material"),
            F.coalesce(F.col("lot_sized_volume"), F.lit(0.0)).alias("volume"),
            "orders", "parts", *carry,
        )
    else:
        remaining = [r[0] for r in parents.select("material").distinct().orderBy("material").collect()]
        raise BomDepthExceeded(max_depth, remaining)
    result = levels[0]
    for rows in levels[1:]:
        result = result.unionByName(rows)
    return result


def explode_bom(top: DataFrame, bom: DataFrame, lot_sizes: DataFrame,
                max_depth: int = DEFAULT_MAX_DEPTH) -> DataFrame:
    """Requirement rows per level, component and description."""
    return explode_levels(top, bom, lot_sizes, max_depth).select(*LEVEL_COLUMNS)


def consolidate_requirements(top: DataFrame, levels: DataFrame, lot_sizes: DataFrame,
                             dimension: DataFrame) -> DataFrame:
    """Sum seed rows and exploded requirements per material, description, explode flag and leaf flag.

    Exploded leaves have the flag N and other exploded rows Y, whatever the
    seed rows they came from say.
    Seed rows count with their raw volume and are never leaves. Non-leaves
    are rounded to whole lots again from the summed volume, with the plant
    lot size only; leaves carry no orders. Material type and group code come
    from the material dimension (null for unknown materials).
    """
    seed_rows = top.select("material", "description", "explode", F.lit(False).alias("is_leaf"),
                           to_double(F.col("volume")).alias("volume"))
    exploded = levels.select(F.col("component").alias("material"), F.col("component_desc").alias("description"),
                             F.when(F.col("is_leaf"), "N").otherwise("Y").alias("explode"), "is_leaf",
                             F.col("requirement").alias("volume"))
    summed = (seed_rows.unionByName(exploded)
              .groupBy("material", "description", "explode", "is_leaf")
              .agg(F.sum("volume").alias("volume")))
    with_lot = summed.join(lot_sizes, "material", "left")
    orders = order_count(F.col("material"), F.col("volume"), F.col("plant_lot_size"))
    leaf = F.col("is_leaf")
    rounded = with_lot.select(
        "material", "description", "explode", "is_leaf", "volume",
        F.when(leaf, F.lit(None).cast("double")).otherwise(orders).alias("orders"),
        F.when(leaf, F.lit(None).cast("double"))
        .otherwise(to_double(F.col("plant_lot_size")) * orders).alias("lot_sized_volume"),
        F.col("plant_lot_size").alias("lot_size"),
    )
    dim = dimension.select("material", "material_type", "group_code")
    return rounded.join(dim, "material", "left")


def planning_exceptions(top: DataFrame, bom: DataFrame, levels: DataFrame, lot_sizes: DataFrame,
                        consolidated: DataFrame, in_house: Column, routing_ops: DataFrame,
                        plant_rows: DataFrame) -> DataFrame:
    """Plan rows that cannot be planned, one row per material and reason.

    ``no_bom``: an exploding seed row whose material has no BOM lines.
    ``no_lot_size``: a seed row, or an exploded non-leaf, without a usable
    lot size. ``no_recipe``: a non-leaf or seed material made in house that
    has no routing. The budget itself is not stopped by any of them.
    Materials are compared by their cleaned keys.
    """
    cleaned = lambda rows, key="material": rows.withColumn(key, clean_key(F.col(key)))
    top, bom, lot_sizes, consolidated = cleaned(top), cleaned(bom), cleaned(lot_sizes), cleaned(consolidated)
    levels, routing_ops, plant_rows = cleaned(levels, "component"), cleaned(routing_ops), cleaned(plant_rows)
    no_bom = (exploding(top).select("material")
              .join(bom.select("material"), "material", "left_anti")
              .select("material", F.lit("no_bom").alias("reason")))
    unusable = F.col("lot_size").isNull() | (F.col("lot_size") == 0)
    seed_lots = top.filter(unusable).select("material")
    exploded = (levels.filter(~F.col("is_leaf")).select(F.col("component").alias("material"))
                .join(lot_sizes, "material", "left")
                .filter(F.col("plant_lot_size").isNull() | (F.col("plant_lot_size") == 0))
                .select("material"))
    no_lot = seed_lots.unionByName(exploded).select("material", F.lit("no_lot_size").alias("reason"))
    made_here = (consolidated.filter(~F.col("is_leaf")).select("material")
                 .join(plant_rows, "material", "inner").filter(in_house).select("material"))
    no_recipe = (made_here.join(routing_ops.select("material"), "material", "left_anti")
                 .select("material", F.lit("no_recipe").alias("reason")))
    return no_bom.unionByName(no_lot).unionByName(no_recipe).distinct()


def split_orders(consolidated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each non-leaf requirement into whole orders plus a fractional remainder row.

    For ``k`` orders (``k > 0``): ``floor(k)`` rows of ``lot_sized_volume / k``,
    then one row of that size times the fraction of ``k`` when it is above 0;
    the rows of one requirement add up to its lot-sized volume. Returns
    ``(orders, rejects)``; a zero, negative or undefined count is rejected.
    """
    rows = consolidated.filter(~F.col("is_leaf"))
    k = F.col("orders")
    valid = k.isNotNull() & (k > 0)
    whole = F.floor(k).cast("int")
    fraction = snap(k - F.floor(k).cast("double"))
    order_qty = F.col("lot_sized_volume") / k
    prepared = rows.filter(valid).select(
        "material", "description", "explode", to_double(F.col("lot_size")).alias("lot_size"),
        whole.alias("_whole"), fraction.alias("_fraction"), order_qty.alias("_order_qty"),
    ).withColumn("_rows", F.col("_whole") + F.when(F.col("_fraction") > 0, 1).otherwise(0))
    # A requirement can stand for very many orders. Its rows are generated in chunks of at most
    # ORDER_CHUNK: the small chunk descriptors are spread over a fixed number of partitions first,
    # so one huge requirement is expanded by many tasks instead of one.
    chunks = prepared.filter(F.col("_rows") >= 1).select(
        "material", "description", "explode", "lot_size", "_whole", "_fraction", "_order_qty", "_rows",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_rows") - 1) / ORDER_CHUNK).cast("int"))).alias("_chunk"),
    )
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    chunks = chunks.repartition(partitions, "material", "_chunk")
    first_seq = F.col("_chunk") * ORDER_CHUNK + 1
    last_seq = F.least(F.col("_chunk") * ORDER_CHUNK + ORDER_CHUNK, F.col("_rows"))
    expanded = chunks.select(
        "material", "description", "explode", "lot_size", "_whole", "_fraction", "_order_qty",
        F.explode(F.sequence(first_seq, last_seq)).alias("seq"),
    )
    orders_out = expanded.select(
        "material", "description", "explode", F.col("seq").cast("int").alias("seq"), "lot_size",
        F.when(F.col("seq") <= F.col("_whole"), F.col("_order_qty"))
        .otherwise(F.col("_order_qty") * F.col("_fraction")).alias("order_qty"),
    )
    reason = (F.when(k.isNull(), F.lit("undefined_orders"))
              .when(k == 0, F.lit("zero_orders"))
              .otherwise(F.lit("negative_orders")))
    rejects = rows.filter(~F.coalesce(valid, F.lit(False))).select(
        "material", "description", to_double(F.col("lot_size")).alias("lot_size"), "lot_sized_volume", "orders",
        reason.alias("reason"),
    )
    return orders_out, rejects


def upload_rows(orders: DataFrame, target_plant: str, due_date: str, firmed: str = "X") -> DataFrame:
    """Order rows in the planning upload layout: product, target plant, quantity, due date, firmed flag."""
    return orders.select(
        F.col("material").alias("product"), F.lit(target_plant).alias("target"),
        F.col("order_qty").alias("quantity"), F.lit(due_date).alias("available_on"), F.lit(firmed).alias("firmed"),
    )
