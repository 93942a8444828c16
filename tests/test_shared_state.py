"""Requests that change the same orders and stock, against one sequential pass over made-up logs."""

import random
from collections import defaultdict
from decimal import Decimal

from routebook.operators import inventory
from routebook.plans import replay
from routebook.sources import requests as rq
from tests.builders import T0, at, request, snapshot, staff_row, table

STAMP = {"created_at": T0, "updated_at": T0}
PLACES = {1: "WAREHOUSE", 2: "SALES", 3: "SALES"}


def order(order_id, status="APPROVED", held=()):
    rows = [{"id": order_id * 10 + i, "stock_location_id": place, "product_id": product, "qty": Decimal(qty), "status": state, **STAMP}
            for i, (place, product, qty, state) in enumerate(held)]
    return {"id": order_id, "order_number": f"O{order_id}", "visit_id": 1, "sales_id": 500, "outlet_id": 1, "order_type": "EC",
            "status": status, "submitted_at": T0, "subtotal": Decimal(9), "discount_total": Decimal(0), "grand_total": Decimal(9),
            "reservations": rows, **STAMP}


def tables(spark, orders, lines, stock, log):
    return snapshot(
        spark, staff=[staff_row(1, "ADMIN")], order_headers=orders, field_requests=log,
        products=[{"id": p, "sku": f"P{p}", "name": f"P{p}", "unit": "PCS", "sell_price": Decimal(1), "cost_price": Decimal(1),
                   "is_active": True, **STAMP} for p in (7, 8)],
        order_items=[{"id": i, "order_id": o, "product_id": p, "qty": Decimal(q), "created_at": T0} for i, (o, p, q) in enumerate(lines, 1)],
        stock_locations=[{"id": i, "code": f"L{i}", "name": f"L{i}", "location_type": kind, "warehouse_id": i, "sales_id": 500,
                          "is_active": True, "created_at": T0} for i, kind in PLACES.items()],
        stock_movements=[{"id": i, "movement_number": f"M{i}", "product_id": p, "to_location_id": place, "movement_type": "OPENING",
                          "qty": Decimal(q), "created_at": T0} for i, ((place, p), q) in enumerate(stock.items(), 1)])


def replayed(t):
    parsed = rq.parse_requests(t["field_requests"])
    judged, then = replay.judge_requests(parsed, t)
    return {r["request_id"]: r["accepted"] for r in replay.verdicts(judged).collect()}, judged, parsed, then


def test_a_loading_sees_what_a_transfer_took(spark):
    move = {"movement_type": "TRANSFER", "product_id": 7, "from_location_id": 1, "to_location_id": 2, "qty": 6}
    load = {"warehouse_location_id": 1, "sales_location_id": 3, "items": [{"product_id": 7, "qty": 5}]}
    t = tables(spark, [], [], {(1, 7): 10}, [request(101, "stock_movement", 1, at(1), move), request(102, "loading", 1, at(2), load)])
    assert replayed(t)[0] == {101: True, 102: False}


def sequential(orders, lines, stock, log):
    """One pass over the log with plain dictionaries."""
    status = {o["id"]: o["status"] for o in orders}
    held = {o["id"]: {(r["stock_location_id"], r["product_id"]): [r["qty"], r["status"]] for r in o["reservations"]} for o in orders}
    wants, stock = defaultdict(dict), defaultdict(int, stock)
    for o, p, q in lines:
        wants[o][p] = q
    made, invoiced, out = {}, set(), {}
    for r in log:
        rid, kind, b = r["request_id"], r["kind"], r["body"]
        o, ok = b.get("order_id"), False
        states = {s for _, s in held.get(o, {}).values()}
        if kind == "order_approve":
            ok = status.get(o) == "SUBMITTED"
            status |= {o: "APPROVED"} if ok else {}
        elif kind in ("stock_movement", "loading"):
            source, target = (b.get("from_location_id"), b.get("to_location_id")) if kind == "stock_movement" else (b["warehouse_location_id"], b["sales_location_id"])
            items = [(b["product_id"], b["qty"])] if kind == "stock_movement" else [(i["product_id"], i["qty"]) for i in b["items"]]
            ok = all(source is None or stock[source, p] >= q for p, q in items)
            for p, q in items if ok else []:
                stock[source, p] -= q
                stock[target, p] += q
        elif kind == "stock_reserve":
            place = b["stock_location_id"]
            others = lambda p: sum(h[place, p][0] for k, h in held.items() if k != o and h.get((place, p), [0, ""])[1] == "RESERVED")
            ok = status.get(o) == "APPROVED" and "COMMITTED" not in states and bool(wants[o]) and all(q <= stock[place, p] - others(p) for p, q in wants[o].items())
            if ok:
                held[o] = {k: v for k, v in held[o].items() if k[0] != place or v[1] != "RESERVED"} | {(place, p): [q, "RESERVED"] for p, q in wants[o].items()}
        elif kind == "stock_commit":
            mine = [(k, v) for k, v in held.get(o, {}).items() if v[1] == "RESERVED"]
            ok = status.get(o) == "APPROVED" and "COMMITTED" not in states and bool(mine) and all(stock[k] >= v[0] for k, v in mine)
            for k, v in mine if ok else []:
                stock[k] -= v[0]
                v[1] = "COMMITTED"
        elif kind == "delivery":
            ok = status.get(o) == "APPROVED" and bool(wants[o]) and states == {"COMMITTED"} and all(d[0] != o for d in made.values())
            made |= {rid: (o, dict(wants[o]))} if ok else {}
        elif kind == "return":
            left, (p, q) = made.get(b["delivery_id"], (0, {}))[1], next((i["product_id"], i["qty"]) for i in b["items"])
            ok = b["delivery_id"] in made and q <= left.get(p, 0)
            if ok:
                left[p] -= q
                stock[b["warehouse_location_id"], p] += q
        elif kind == "invoice":
            ok = b["delivery_id"] in made and b["delivery_id"] not in invoiced
            invoiced |= {b["delivery_id"]} if ok else set()
        out[rid] = ok
    return out, {k: q for k, q in stock.items() if k[0] is not None}, held


def test_the_replay_equals_one_sequential_pass(spark):
    rng = random.Random(32)
    orders = [order(i, rng.choice(["SUBMITTED", "APPROVED"]), [(2, 7, 2, "RESERVED")] if i % 4 == 0 else ()) for i in range(1, 9)]
    lines = [(o["id"], p, rng.randint(1, 4)) for o in orders for p in (7, 8) if p == 7 or rng.random() < 0.5]
    stock = {(place, p): rng.randint(8, 20) for place in PLACES for p in (7, 8)}
    log, deliveries = [], [999]
    for rid in range(101, 261):
        kind = rng.choice(["order_approve", "stock_reserve", "stock_reserve", "stock_commit", "stock_commit", "delivery", "delivery", "return", "invoice",
                           "stock_movement", "loading"])
        item = {"product_id": rng.choice([7, 8]), "qty": rng.randint(1, 3)}
        body = {"stock_movement": {"movement_type": "ADJUSTMENT", "from_location_id": rng.choice([1, 2, 3]), "to_location_id": None, **item}
                if rng.random() < 0.5 else {"movement_type": "ADJUSTMENT", "to_location_id": rng.choice([1, 2, 3]), **item},
                "loading": {"warehouse_location_id": 1, "sales_location_id": rng.choice([2, 3]), "items": [item]},
                "return": {"delivery_id": rng.choice(deliveries), "warehouse_location_id": 1, "items": [item]},
                "invoice": {"delivery_id": rng.choice(deliveries)}}.get(kind, {"order_id": rng.randint(1, 9)})
        if kind == "stock_reserve":
            body["stock_location_id"] = rng.choice([2, 3])
        if kind == "delivery":
            deliveries.append(rid)
        log.append({**request(rid, kind, 1, at(rid // 3), body), "body": body})
    t = tables(spark, orders, lines, stock, log)
    got, judged, parsed, then = replayed(t)
    want, left, held = sequential(orders, lines, stock, log)
    assert got == want
    assert any(not ok for ok in want.values()) and len({r["kind"] for r in log if want[r["request_id"]]}) == 8

    after = replay.orders_after(judged, parsed, then)
    assert {r["id"]: {(x["stock_location_id"], x["product_id"]): [x["qty"], x["status"]] for x in r["reservations"]} for r in after.collect()} == held
    moved = replay.next_snapshot(judged, parsed, t, then)["stock_movements"]
    assert moved.select("movement_number").distinct().count() == moved.select("id").distinct().count() == moved.count()
    balances = {(r["location_id"], r["product_id"]): r["qty"] for r in inventory.stock_balances(moved).collect()}
    assert balances == {k: q for k, q in left.items() if k in balances} and all(q >= 0 for q in balances.values())


def test_an_empty_log_leaves_the_order_book_as_it_was(spark, small_dir):
    from routebook.sources.tables import Snapshot
    t = Snapshot(spark, small_dir).override("field_requests", table(spark, "field_requests", []))
    parsed = rq.parse_requests(t["field_requests"])
    judged, then = replay.judge_requests(parsed, t)
    after = t
    for name, rows in replay.next_snapshot(judged, parsed, t, then).items():
        after = after.override(name, rows)
    assert replay.order_book(after).exceptAll(replay.order_book(t)).isEmpty()
    assert replay.stock_ledger(parsed, t).isEmpty()
