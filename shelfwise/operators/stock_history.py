"""Past stock, rebuilt from today's quantity and the ledger: spells of low stock, and the age of what is
left when the oldest units leave first.

A stock row with very many movements is never sorted in one task. Its movements are summed per day, the day
totals are summed up, and each movement adds its running sum within the day. Events in the order of time
are numbered and paired by the balanced ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import fractional_days_between, ntz, whole_units_between
from shelfwise.operators.ledger import dedupe_ledger
from shelfwise.operators.ranking import rank_within_groups
from shelfwise.session import materialize


def running_totals(moves: DataFrame, amounts: list[str], order: list[str]) -> DataFrame:
    """Replace each of `amounts` by its sum over the stock row's movements up to this one, by `order`,
    which starts with `created_at`; `<amount>_all` is the sum over all of them."""
    keys = ["inventory_id", "day"]
    moves = materialize(moves.withColumn("day", F.to_date("created_at")), "movements")
    days = moves.groupBy(*keys).agg(*[F.sum(a).alias(f"{a}_day") for a in amounts])
    whole = Window.partitionBy("inventory_id")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *keys, *[F.coalesce(F.sum(f"{a}_day").over(earlier), F.lit(0)).alias(f"{a}_before")
                 for a in amounts],
        *[F.sum(f"{a}_day").over(whole).alias(f"{a}_all") for a in amounts])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = moves.withColumns({a: F.sum(a).over(within) for a in amounts}).join(days, keys)
    return summed.withColumns({a: F.col(a) + F.col(f"{a}_before") for a in amounts}).drop(
        "day", *[f"{a}_before" for a in amounts])


def low_stock_history(inventory: DataFrame, ledger: DataFrame, products: DataFrame,
                      as_of) -> DataFrame:
    """Every unbroken period in which a stock row was below its product's threshold.

    Stock before a movement is today's quantity less all changes since. `started_at` is null for a period
    that began before the first movement, `ended_at` for one that lasts; `days` then count to `as_of`.
    """
    rows = inventory.select(F.col("id").alias("inventory_id"), "product_id", "warehouse_id",
                            "quantity").join(
        products.select(F.col("id").alias("product_id"), F.col("low_stock_threshold").alias("least"))
        .where("least IS NOT NULL"), "product_id")
    # Movements of the same moment take effect together.
    changes = dedupe_ledger(ledger.select("id", "inventory_id", "created_at", "quantity_change"))
    changes = changes.groupBy("inventory_id", "created_at").agg(
        F.sum("quantity_change").alias("change")).withColumn("own", F.col("change"))
    stock = rows.join(running_totals(changes, ["change"], ["created_at"]), "inventory_id", "left")
    after = F.col("quantity") - F.coalesce(F.col("change_all") - F.col("change"), F.lit(0))
    low_after, low_before = after < F.col("least"), after - F.col("own") < F.col("least")
    turns = stock.where(low_after != low_before).select(
        "inventory_id", F.col("created_at").alias("at"))
    totals = changes.groupBy("inventory_id").agg(F.sum("change").alias("change_all"))
    at_first = rows.join(totals, "inventory_id", "left").where(
        F.col("quantity") - F.coalesce("change_all", F.lit(0)) < F.col("least"))
    turns = turns.unionByName(at_first.select("inventory_id", F.lit(None).cast("timestamp_ntz")
                                              .alias("at")))
    # Stock turns low and back in alternation, so odd turns start a period and even ones end it.
    numbered = rank_within_groups(turns, "inventory_id", [F.col("at").asc_nulls_first()], "turn")
    starts = F.col("turn") % 2 == 1
    spells = numbered.groupBy("inventory_id", F.expr("(turn + 1) div 2").cast("int").alias("spell")).agg(
        F.max(F.when(starts, F.col("at"))).alias("started_at"),
        F.max(F.when(~starts, F.col("at"))).alias("ended_at"))
    lasted = fractional_days_between(F.col("started_at"), F.coalesce("ended_at", ntz(as_of)))
    return spells.join(rows, "inventory_id").select(
        "inventory_id", "spell", "product_id", "warehouse_id", "started_at", "ended_at",
        F.when(F.col("started_at").isNotNull(), F.greatest(lasted, F.lit(0.0))).alias("days"))


def stock_age_layers(inventory: DataFrame, ledger: DataFrame, as_of) -> DataFrame:
    """Units left of every receipt when the oldest units leave first, and when its last unit left.

    All units of a stock row lie on one line in the order in which they came: the opening stock, then the
    receipts. What left takes them from the start of that line, so a receipt is used up once the units gone
    reach its end. Units taken before any were there are taken from the next receipts, which then count as
    gone on arrival. An opening stock below zero is such a debt.
    """
    rows = inventory.select(F.col("id").alias("inventory_id"), "quantity")
    moves = dedupe_ledger(ledger.select("id", "inventory_id", "created_at", "quantity_change")).join(
        rows.select("inventory_id"), "inventory_id", "left_semi")
    change = F.col("quantity_change").cast("long")
    moves = moves.withColumns({"came": F.greatest(change, F.lit(0)), "gone": F.greatest(-change, F.lit(0))})
    line = running_totals(moves, ["came", "gone"], ["created_at", "id"]).join(rows, "inventory_id")
    opening = F.col("quantity") - F.col("came_all") + F.col("gone_all")
    line = line.withColumns({
        "came": F.col("came") + F.greatest(opening, F.lit(0)),
        "gone": F.col("gone") + F.greatest(-opening, F.lit(0)),
        "gone_all": F.col("gone_all") + F.greatest(-opening, F.lit(0))})
    is_receipt = F.col("quantity_change") > 0
    line = materialize(line.where("quantity_change != 0").select(
        "id", "inventory_id", "created_at", "quantity_change", "came", "gone", "gone_all",
        is_receipt.alias("receipt"), F.when(is_receipt, F.col("came")).otherwise(F.col("gone"))
        .alias("reach")), "unit-lines")
    # A receipt that ends at a place on the line is followed by the departure that reaches this place.
    numbered = rank_within_groups(line.select("id", "inventory_id", "created_at", "receipt", "reach"),
                                  "inventory_id", [F.col("reach"), F.col("receipt").desc(), F.col("id")],
                                  "place")
    departures = rank_within_groups(numbered.where("NOT receipt"), "inventory_id", [F.col("place")], "nth")
    receipts = rank_within_groups(numbered.where("receipt"), "inventory_id", [F.col("place")], "nth")
    # Before a receipt at a place lie as many departures as there are places not taken by receipts.
    ends = receipts.select("id", "inventory_id", (F.col("place") - F.col("nth") + 1).alias("nth")).join(
        departures.select("inventory_id", "nth", F.col("created_at").alias("left_at")),
        ["inventory_id", "nth"], "left").select("id", "left_at")
    left = F.least(F.greatest(F.col("came") - F.col("gone_all"), F.lit(0)), F.col("quantity_change"))
    used_up = F.when(F.col("gone") >= F.col("came"), F.col("created_at")).otherwise(F.col("left_at"))
    return line.where("receipt").join(ends, "id").withColumn("units_left", left.cast("long")).select(
        "id", "inventory_id", "created_at", F.col("quantity_change").alias("received"), "units_left",
        F.when(F.col("units_left") == 0, used_up).alias("used_up_at"),
        F.when(F.col("units_left") > 0, whole_units_between(F.col("created_at"), ntz(as_of), 86_400))
        .alias("age_days"))
