"""Declared schemas of the tables the jobs read.

Streams need a schema before any file has landed, and reading with a
declared schema means a stray file cannot change the types a job sees.
"""

from __future__ import annotations

from feedwork.operators.orders import ORDER_RECORD_FIELDS

# Lines from temperature sensors, in arrival order.
SENSOR_FEED = "line_id bigint, received_at timestamp, source_file string, line string"
# Sales lines from store registers, in arrival order.
STORE_FEED = "line_id bigint, received_at timestamp, line string"
# Lines of landed text files.
TEXT_LINES = "line_id bigint, path string, line_no int, line string"
# Tagged integer values sent by producers.
TAGGED_EVENTS = "event_id bigint, tag string, value int, emitted_at timestamp"
# The order-management table: the order record's fields plus change times.
OMS_ORDERS = (", ".join(f"{name} {spark_type}" for name, spark_type in ORDER_RECORD_FIELDS)
              + ", created_at timestamp, updated_at timestamp")
# The order-management table's change log: what was done to which order, and
# its record afterwards.
OMS_ORDER_CHANGES = ("change_id bigint, op string, "
                     + ", ".join(f"{name} {spark_type}" for name, spark_type in ORDER_RECORD_FIELDS)
                     + ", created_at timestamp, updated_at timestamp, arrived_at timestamp")
# A text file read as lines.
TEXT_FILE_LINE = "value string"

TABLES = {
    "sensor_feed": SENSOR_FEED,
    "store_feed": STORE_FEED,
    "text_lines": TEXT_LINES,
    "tagged_events": TAGGED_EVENTS,
    "oms_orders": OMS_ORDERS,
    "oms_order_changes": OMS_ORDER_CHANGES,
}
