SELECT count(*) AS row_count FROM clickstream_raw
