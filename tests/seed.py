"""A small equipment shop's deliveries and audit rules, made up for the tests.

Batch 10 has one event of each kind. Batch 20 reprices the lantern. Batch 35
repeats a customer and ends both staging tables, so losing its customers lowers
only the customer mark.
"""

import datetime as dt
import json

BATCH_IDS = (10, 20, 35)


def customer(entity_id, first, last, gender):
    return {"entity_id": entity_id, "entity_type": "customer",
            "entity": {"first_name": first, "last_name": last, "gender": gender}}


def product(entity_id, name, price):
    return {"entity_id": entity_id, "entity_type": "product", "entity": {"product_name": name, "unit_price": price}}


ELEMENTS = {
    10: [product(71, "storm lantern", 48), customer(12, "Ida", "Moreau", "F")],
    20: [product(72, "hemp rope", 9), customer(14, "Noor", "Haddad", "F"), product(71, "storm lantern", 52),
         customer(13, "Tomas", "Vega", "M")],
    35: [customer(15, "Jun", "Park", "M"), product(73, "camp kettle", 31), customer(12, "Ida", "Moreau", "F")],
}

# Ids run by batch, then by entity id, not by array position.
EVENT_IDS = {
    (10, 12): 1, (10, 71): 2,
    (20, 13): 3, (20, 14): 4, (20, 71): 5, (20, 72): 6,
    (35, 12): 7, (35, 15): 8, (35, 73): 9,
}


def delivery_rows(batch_ids=BATCH_IDS):
    return [(b, dt.datetime(2026, 3, b % 28 + 1), json.dumps({"batch_id": b, "batch_data": ELEMENTS[b]})) for b in batch_ids]


def rules():
    """Two key rules, the first entered twice, and a value rule that key audits must leave alone."""
    def rule(reference_id, kind, source_column, target_column):
        return (reference_id, "nightly", "raw", "entity_extract", source_column, None, f"entity_type = '{kind}'",
                "stg", f"stg_{kind}s", target_column)

    return [
        rule(5, "customer", "entity_event_id", "entity_event_id"),
        rule(6, "product", "entity_event_id", "entity_event_id"),
        rule(9, "customer", "entity_event_id", "entity_event_id"),
        rule(11, "customer", "entity_json_data", "lname"),
    ]
