WITH parsed AS (
    SELECT
        *,
        [
            CASE WHEN json_type(payload, field) = 'VARCHAR' THEN json_extract_string(payload, field) END
            FOR field IN ['event_id', 'user_id', 'event_type', 'page_url', 'event_timestamp']
        ] AS fields
    FROM (
        SELECT * REPLACE (CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS payload) FROM stream_records
    )
)
SELECT
    fields[1] AS event_id,
    fields[2] AS user_id,
    fields[3] AS event_type,
    fields[4] AS page_url,
    make_timestamp(epoch_us(try_cast(fields[5] AS TIMESTAMPTZ))) AS event_timestamp,
    event_timestamp::DATE AS event_date,
    arrived_at
FROM parsed
WHERE event_id <> ''
    AND event_timestamp IS NOT NULL
    AND regexp_full_match(
        fields[5], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
    )
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, shard_id, shard_offset) = 1
