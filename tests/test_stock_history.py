"""Past stock and the age of what is left, against a replay of one movement after another."""

from collections import defaultdict, deque

from support import assert_same_rows, data_root
from tables import frame, ts

from shelfwise.operators import stock_history
from shelfwise.operators.stock_history_sql import LOW_STOCK_HISTORY_SQL
from shelfwise.plans import jobs
from shelfwise.plans.settings import report_time
from shelfwise.sources.tables import Tables


def movements(spark, rows):
    return frame(spark, "inventory_transactions", [
        {"id": i, "inventory_id": 1, "quantity_change": change, "created_at": ts(day)}
        for i, change, day in rows])


def replay(quantity, moves):
    """Units left and time of the last unit's departure per receipt, from a queue of receipts."""
    opening = quantity - sum(m.quantity_change for m in moves)
    owed, waiting = max(-opening, 0), deque([[None, max(opening, 0)]])
    left, used_up = {}, {}
    for move in sorted(moves, key=lambda m: (m.created_at, m.id)):
        units = move.quantity_change
        if units > 0:
            left[move.id] = units
            waiting.append([move.id, units])
            units, owed = owed, 0
        else:
            units = -units
        while units and waiting:
            key, there = waiting[0]
            taken = min(units, there)
            waiting[0][1] -= taken
            units -= taken
            if key is not None:
                left[key] -= taken
                if left[key] == 0:
                    used_up[key] = move.created_at
            if waiting[0][1] == 0:
                waiting.popleft()
        owed += units
    return {key: (n, used_up.get(key)) for key, n in left.items()}


def test_layers_equal_a_queue(spark):
    root = data_root("odd")
    tables = Tables(spark, root)
    as_of = report_time(spark, tables)
    quantity = {r.id: r.quantity for r in tables["inventory"].collect()}
    by_row = defaultdict(list)
    for move in tables["inventory_transactions"].distinct().collect():
        by_row[move.inventory_id].append(move)
    expected = {key: values for row, moves in by_row.items() if row in quantity
                for key, values in replay(quantity[row], moves).items()}
    found = jobs.stock_age_layers(spark, root).collect()
    assert {r.id: (r.units_left, r.used_up_at) for r in found} == expected
    assert len(found) == len(expected) and any(r.units_left for r in found)
    assert all(r.age_days == ((as_of - r.created_at).days if r.units_left else None) for r in found)


def test_debt_is_paid_by_the_next_receipts(spark):
    stock = frame(spark, "inventory", [{"id": 1, "product_id": 1, "warehouse_id": 1, "quantity": 4}])
    moves = movements(spark, [(1, -5, "2024-01-01"), (2, 3, "2024-01-02"), (3, 6, "2024-01-03"),
                              (3, 6, "2024-01-03")])
    found = stock_history.stock_age_layers(stock, moves, ts("2024-01-05T12:00")).orderBy("id").collect()
    assert [(r.received, r.units_left, r.used_up_at, r.age_days) for r in found] == [
        (3, 0, ts("2024-01-02"), None), (6, 4, None, 2)]


def test_low_stock_periods_equal_sql(spark):
    root = data_root("odd")
    assert_same_rows(jobs.low_stock_history(spark, root), root, LOW_STOCK_HISTORY_SQL)


def test_a_period_lasts_from_the_fall_to_the_refill(spark):
    stock = frame(spark, "inventory", [{"id": 1, "product_id": 1, "warehouse_id": 1, "quantity": 12}])
    products = frame(spark, "products", [{"id": 1, "low_stock_threshold": 10}])
    moves = movements(spark, [(1, -7, "2024-03-01"), (2, 8, "2024-03-05")])
    (found,) = stock_history.low_stock_history(stock, moves, products, ts("2024-04-01")).collect()
    assert (found.spell, found.started_at, found.ended_at, found.days) == (
        1, ts("2024-03-01"), ts("2024-03-05"), 4.0)
