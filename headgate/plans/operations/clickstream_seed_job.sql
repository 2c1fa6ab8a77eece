SELECT
    printf('evt_%05d', i) AS event_id,
    printf('user_%03d', i % 200 + 1) AS user_id,
    ['page_view', 'page_view', 'page_view', 'click', 'click', 'signup', 'purchase'][i % 7 + 1] AS event_type,
    ['/home', '/pricing', '/features', '/blog', '/about', '/register', '/checkout'][i % 7 + 1] AS page_url,
    TIMESTAMP '2024-01-31 06:00:00' - to_days(i % 30) - to_minutes(i % 1440) AS event_timestamp
FROM (SELECT unnest(generate_series(1, greatest(count(*), 5000))) AS i FROM clickstream_raw)
