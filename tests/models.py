"""Plain sequential models of the command replays, for small inputs only.

They apply validated commands one at a time to Python dicts, exactly as the
rules read, and serve as the brute-force reference of the Spark replays.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


def replay_items(items, receipts, commands, bases):
    """items: {id: [type, supplier, stock]}; receipts: list of (id, item_id, date, cost).

    commands: validated rows with seq, op, reject_reason, qty, price, item_id,
    item_type, supplier, cmd_date.  Returns (outcomes, items, new_receipts,
    new_sales, removed).
    """
    items = {k: list(v) for k, v in items.items()}
    carry = {}
    for rid, iid, d, cost in receipts:
        if iid is None or cost is None:
            continue
        key = (0, dt.date.min, rid) if d is None else (1, d, rid)
        if iid not in carry or key > carry[iid][0]:
            carry[iid] = (key, cost)
    outcomes, new_receipts, new_sales, removed = {}, [], [], set()
    last_id = bases["items"]
    for c in sorted(commands, key=lambda c: c["seq"]):
        seq, op = c["seq"], c["op"]
        if c["reject_reason"] is not None:
            outcomes[seq] = (op, False, c["reject_reason"], None)
            continue
        if op == "receive":
            last_id += c["price"] is not None
            matches = [k for k, v in items.items() if v[0] == c["item_type"] and v[1] == c["supplier"]]
            rid = bases["receipts"] + seq
            if matches:
                t = min(matches)
                items[t][2] = (items[t][2] or 0) + c["qty"]
                cost = c["price"] if c["price"] is not None else (carry[t][1] if t in carry else Decimal("0.00"))
            elif c["price"] is None:
                outcomes[seq] = (op, False, "cost_required", None)
                continue
            else:
                t = last_id
                items[t] = [c["item_type"], c["supplier"], c["qty"]]
                cost = c["price"]
            key = (1, c["cmd_date"], rid)
            if t not in carry or key > carry[t][0]:
                carry[t] = (key, cost)
            new_receipts.append((rid, t, c["qty"], c["cmd_date"], cost))
            outcomes[seq] = (op, True, None, t)
        elif op == "sell":
            t = c["item_id"]
            if t not in items:
                outcomes[seq] = (op, False, "not_found", None)
            elif (items[t][2] or 0) < c["qty"]:
                outcomes[seq] = (op, False, "insufficient_stock", None)
            else:
                items[t][2] = (items[t][2] or 0) - c["qty"]
                new_sales.append((bases["sales"] + seq, t, c["qty"], c["cmd_date"], c["price"]))
                outcomes[seq] = (op, True, None, t)
        elif op == "delete":
            t = c["item_id"]
            if t in items:
                del items[t]
                removed.add(t)
            outcomes[seq] = (op, True, None, t)
    return outcomes, items, new_receipts, new_sales, removed


def replay_machines(machines, commands, bases):
    """machines: {id: dict(row)}; commands: validated rows (seq, op, reject_reason,
    machine_id, serial_number, machine_type, machine_name, counter_v, qty, price,
    cmd_date, start_d, end_d, return_d, ...).

    Returns (outcomes, machines, events) where events lists the accepted
    commands in seq order as (seq, op, entity_id, extra).
    """
    machines = {k: dict(v) for k, v in machines.items()}
    outcomes, events = {}, []
    last_id = bases["machines"]
    for c in sorted(commands, key=lambda c: c["seq"]):
        seq, op = c["seq"], c["op"]
        if c["reject_reason"] is not None:
            outcomes[seq] = (op, False, c["reject_reason"], None)
            continue
        reason, entity, extra = None, None, {}
        if op == "register":
            last_id += 1
            if any(m["serial_number"] == c["serial_number"] for m in machines.values()):
                reason = "duplicate_serial"
            else:
                entity = last_id
                machines[entity] = {
                    "id": entity,
                    "machine_type": c["machine_type"],
                    "machine_name": c["machine_name"],
                    "counter": c["counter_v"],
                    "status": "in_stock",
                    "acquired_date": c["cmd_date"],
                    "cost": c["price"],
                    "serial_number": c["serial_number"],
                    "maintenance_interval": 90,
                    "last_maintenance_date": None,
                }
        else:
            t = c["machine_id"]
            m = machines.get(t)
            if m is None:
                reason = "not_found"
            elif op == "rent":
                reason = None if m["status"] == "in_stock" else "wrong_status"
                if reason is None:
                    m["status"] = "rented"
            elif op == "return":
                reason = None if m["status"] == "rented" else "wrong_status"
                if reason is None:
                    m["status"] = "in_stock"
                    m["counter"] = c["counter_v"]
            elif op == "sell":
                if m["status"] != "in_stock":
                    reason = "wrong_status"
                elif c["qty"] > 1:
                    reason = "quantity_not_one"
                else:
                    extra = {"name": m["machine_name"], "cost": m["cost"]}
                    del machines[t]
            elif op == "delete":
                if m["status"] == "rented":
                    reason = "wrong_status"
                else:
                    del machines[t]
            elif op == "counter":
                if m["status"] != "in_stock":
                    reason = "wrong_status"
                elif c["counter_v"] < (m["counter"] or 0):
                    reason = "counter_decreased"
                else:
                    m["counter"] = c["counter_v"]
            elif op == "maintain":
                m["last_maintenance_date"] = c["cmd_date"]
            if reason is None:
                entity = t
        outcomes[seq] = (op, reason is None, reason, entity)
        if reason is None:
            events.append((seq, op, entity, c, extra))
    return outcomes, machines, events
