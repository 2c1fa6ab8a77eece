"""Input table schemas. Timestamps are timezone-naive and represent UTC."""

CUSTOMER_SCHEMA = "customer_id string, name string, email string, status string, created_at timestamp_ntz"
CUSTOMER_COLUMNS = ("customer_id", "name", "email", "status", "created_at")
CUSTOMER_FIELDS = CUSTOMER_COLUMNS[1:]

EVENT_SCHEMA = "event_id string, user_id string, event_type string, page_url string, event_timestamp timestamp_ntz"
EVENT_COLUMNS = ("event_id", "user_id", "event_type", "page_url", "event_timestamp")

# Event types emitted by the site, in conversion funnel order.
EVENT_TYPES = ("page_view", "click", "signup", "purchase")

SCHEMAS = {
    "customers_raw": CUSTOMER_SCHEMA,
    "customer_landings": (
        f"landing_id bigint, delivery_id bigint, source_system string, landed_at timestamp_ntz, {CUSTOMER_SCHEMA}"
    ),
    "customer_deliveries": "delivery_id bigint, source_system string, sent_at timestamp_ntz, declared_rows bigint",
    "customer_feed_lines": (
        "line_id bigint, source_system string, file_name string, file_format string, landed_at timestamp_ntz, "
        "line_no bigint, line_text string"
    ),
    "clickstream_raw": EVENT_SCHEMA,
    "clickstream_arrivals": f"{EVENT_SCHEMA}, arrived_at timestamp_ntz",
    "stream_records": "shard_id bigint, shard_offset bigint, arrived_at timestamp_ntz, payload string",
    "run_messages": (
        "message_id bigint, tenant_id bigint, run_id bigint, step string, recorded_at timestamp_ntz, body string"
    ),
    "run_schedules": (
        "schedule_id bigint, tenant_id bigint, chain string, period_hours bigint, "
        "first_due timestamp_ntz, last_due timestamp_ntz"
    ),
}
