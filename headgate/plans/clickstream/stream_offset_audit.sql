WITH steps AS (
    SELECT
        *,
        greatest(shard_offset - lag(shard_offset) OVER (PARTITION BY shard_id ORDER BY shard_offset) - 1, 0) AS hole
    FROM stream_records
)
SELECT
    shard_id,
    count(DISTINCT shard_offset) AS records,
    count(*) - records AS rereads,
    min(shard_offset) AS first_offset,
    max(shard_offset) AS last_offset,
    count(*) FILTER (hole > 0) AS holes,
    sum(hole)::BIGINT AS missing_offsets,
    max(hole) AS longest_hole,
    max(arrived_at) AS last_arrived
FROM steps
GROUP BY shard_id
