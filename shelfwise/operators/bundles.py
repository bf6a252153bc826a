"""Bundles: leaf components of nested bundles, multi-level cycles, and component demand.

Both graph jobs walk the bundle graph level by level with a bounded loop of joins (at most
`max_depth` rounds). Each level's frontier is checkpointed to the shared folder, which cuts the
lineage and lets a lost executor recompute one level rather than the whole walk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import shared_dir


def explosion_edges(product_bundles: DataFrame) -> DataFrame:
    """Usable bundle lines: positive quantity, no self-reference; repeated pairs add up."""
    return (
        product_bundles.where(
            (F.col("quantity") > 0) & (F.col("bundle_id") != F.col("component_id")))
        .groupBy("bundle_id", "component_id")
        .agg(F.sum("quantity").cast("long").alias("qty"))
    )


def bundle_explosion(product_bundles: DataFrame, max_depth: int = 10) -> DataFrame:
    """Leaf components of every bundle, quantities multiplied along and summed over all paths.

    A path stops at a leaf (a product with no outgoing line). It is cut, contributing nothing,
    when it would revisit a product already on it or exceed `max_depth` lines. Only products on a
    cycle can be met again, so only these are remembered. The frontier is kept per (bundle, current
    product, set of remembered products): paths that agree on these continue identically, so summing
    their multipliers there is exact. Outside cycles it holds each product once per bundle, however
    many paths lead there.
    """
    spark = product_bundles.sparkSession
    shared_dir(spark)
    edges = explosion_edges(product_bundles)
    cyclic = _without_dead_ends(
        edges.select(F.col("bundle_id").alias("src"), F.col("component_id").alias("dst")), max_depth)
    cyclic = cyclic.select(F.col("src").alias("component_id"), F.lit(True).alias("again")).distinct()
    edges = edges.join(cyclic, "component_id", "left").checkpoint(eager=True)
    parents = edges.select(F.col("bundle_id").alias("node")).distinct()
    met = F.when(F.col("again"), F.array("component_id")).otherwise(F.array().cast("array<bigint>"))
    frontier = edges.select(
        F.col("bundle_id").alias("root"),
        F.col("component_id").alias("node"),
        F.col("qty").alias("mult"),
        met.alias("visited"),
    )
    leaves: list[DataFrame] = []
    for depth in range(1, max_depth + 1):
        frontier = frontier.checkpoint(eager=True)
        if frontier.isEmpty():
            break
        leaves.append(frontier.join(parents, "node", "left_anti").select("root", "node", "mult"))
        if depth == max_depth:
            break
        step = edges.select(F.col("bundle_id").alias("node"), F.col("component_id").alias("next"),
                            "qty", met.alias("met"))
        frontier = (
            frontier.join(step, "node")
            .where((F.col("next") != F.col("root")) & ~F.array_contains("visited", F.col("next")))
            .select(
                "root",
                F.col("next").alias("node"),
                (F.col("mult") * F.col("qty")).alias("mult"),
                F.array_sort(F.concat("visited", "met")).alias("visited"),
            )
            .groupBy("root", "node", "visited")
            .agg(F.sum("mult").alias("mult"))
        )
    if not leaves:
        return spark.createDataFrame([], "bundle_id bigint, component_id bigint, quantity bigint")
    found = leaves[0]
    for part in leaves[1:]:
        found = found.unionByName(part)
    return (
        found.groupBy(F.col("root").alias("bundle_id"), F.col("node").alias("component_id"))
        .agg(F.sum("mult").cast("long").alias("quantity"))
        .where(F.col("quantity") > 0)
    )


def _without_dead_ends(edges: DataFrame, rounds: int) -> DataFrame:
    """`edges` (src, dst) less those that lie on no cycle because a walk starts or ends there.

    Every round strips the outermost products; it stops early once there are none.
    """
    edges = edges.checkpoint(eager=True)
    left = edges.count()
    for _ in range(rounds):
        kept = edges.join(edges.select(F.col("dst").alias("src")), "src", "left_semi").join(
            edges.select(F.col("src").alias("dst")), "dst", "left_semi").checkpoint(eager=True)
        before, left = left, kept.count()
        edges = kept
        if left in (0, before):
            break
    return edges


def bundle_cycles(product_bundles: DataFrame, max_depth: int = 10) -> DataFrame:
    """Products on a directed cycle of 2..max_depth lines, with the shortest such cycle length.

    Bundle lines that lead nowhere are stripped first, which leaves little more than the cycles. A
    breadth-first walk from every product left records the first level at which it returns to its
    start: the shortest closed walk through a product is a simple cycle, so that level is the
    shortest cycle length. Each (start, product) pair is expanded only at the level it is first
    reached.
    """
    spark = product_bundles.sparkSession
    shared_dir(spark)
    edges = _without_dead_ends(
        product_bundles.where(F.col("bundle_id") != F.col("component_id"))
        .select(F.col("bundle_id").alias("src"), F.col("component_id").alias("dst"))
        .distinct(), max_depth)
    frontier = edges.select(F.col("src").alias("start"), F.col("dst").alias("node"))
    seen = None
    found: list[DataFrame] = []
    for depth in range(1, max_depth + 1):
        frontier = frontier.checkpoint(eager=True)
        if frontier.isEmpty():
            break
        if depth >= 2:
            found.append(frontier.where(F.col("start") == F.col("node"))
                         .select(F.col("start").alias("bundle_id"),
                                 F.lit(depth).alias("cycle_length")))
        if depth == max_depth:
            break
        seen = frontier if seen is None else seen.unionByName(frontier)
        frontier = (
            frontier.where(F.col("start") != F.col("node"))
            .join(edges.withColumnRenamed("src", "node"), "node")
            .select("start", F.col("dst").alias("node"))
            .distinct()
            .join(seen, ["start", "node"], "left_anti")
        )
    if not found:
        return spark.createDataFrame([], "bundle_id bigint, cycle_length int")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.groupBy("bundle_id").agg(F.min("cycle_length").cast("int").alias("cycle_length"))


def buildable_bundles(explosion: DataFrame, inventory: DataFrame) -> DataFrame:
    """How many of each bundle every warehouse can put together, and the component that limits it.

    A component without stock counts as none available. To name the first such component without
    listing the missing ones, the components of a bundle are numbered: among those a warehouse has, the
    first whose number differs from its position follows a missing one.
    """
    by_component = Window.partitionBy("bundle_id").orderBy("component_id")
    needed = explosion.withColumn("number", F.row_number().over(by_component))
    sizes = needed.groupBy("bundle_id").agg(F.max("number").alias("components"))
    available = inventory.groupBy(F.col("product_id").alias("component_id"), "warehouse_id").agg(
        F.greatest(F.sum(F.col("quantity") - F.col("reserved_qty")), F.lit(0)).alias("available"))
    here = Window.partitionBy("bundle_id", "warehouse_id").orderBy("number")
    held = needed.join(available, "component_id").withColumn("position", F.row_number().over(here))
    fewest = held.groupBy("bundle_id", "warehouse_id").agg(
        F.min(F.struct(F.expr("available div quantity").alias("bundles"), "component_id"))
        .alias("least"),
        F.min(F.when(F.col("number") != F.col("position"), F.col("position"))).alias("gap"),
        F.count(F.lit(1)).alias("held"))
    missing = F.coalesce("gap", F.when(F.col("held") < F.col("components"), F.col("held") + 1))
    judged = fewest.join(sizes, "bundle_id").withColumn("number", missing).join(
        needed.select("bundle_id", "number", F.col("component_id").alias("missing_id")),
        ["bundle_id", "number"], "left")
    none_left = F.when(F.col("least.bundles") == 0, F.col("least.component_id"))
    return judged.select(
        "bundle_id", "warehouse_id",
        F.when(F.col("missing_id").isNull(), F.col("least.bundles")).otherwise(0).cast("long")
        .alias("buildable"),
        F.when(F.col("missing_id").isNull(), F.col("least.component_id"))
        .otherwise(F.least("missing_id", none_left)).alias("limiting_component_id"))


def containing_bundles(product_bundles: DataFrame, components: DataFrame) -> DataFrame:
    """All bundles that hold each component (`component_id`) at any depth, and the fewest lines
    (`levels`) that lead to it. A component in a cycle is not reported as its own bundle."""
    shared_dir(product_bundles.sparkSession)
    lines = explosion_edges(product_bundles).select(
        F.col("component_id").alias("part"), "bundle_id").checkpoint(eager=True)
    found = components.select("component_id", F.col("component_id").alias("bundle_id"),
                              F.lit(0).alias("levels")).distinct().checkpoint(eager=True)
    newest = found
    while not newest.isEmpty():
        above = newest.select("component_id", F.col("bundle_id").alias("part"), "levels").join(
            lines, "part").select("component_id", "bundle_id", (F.col("levels") + 1).alias("levels"))
        newest = above.distinct().join(found, ["component_id", "bundle_id"], "left_anti").checkpoint(
            eager=True)
        found = found.unionByName(newest)
    return found.where("levels > 0")


def bundle_component_demand(bundle_sales: DataFrame, explosion: DataFrame) -> DataFrame:
    """Leaf units consumed by bundle sales per warehouse.

    `bundle_sales` has (product_id, warehouse_id, total_sold); products that are not bundles
    find no explosion row and contribute nothing.
    """
    return (
        bundle_sales.select("product_id", "warehouse_id", "total_sold")
        .join(explosion.withColumnRenamed("bundle_id", "product_id"), "product_id")
        .groupBy("component_id", "warehouse_id")
        .agg(F.sum(F.col("total_sold") * F.col("quantity")).cast("long").alias("units"))
    )
