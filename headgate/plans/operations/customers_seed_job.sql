SELECT
    printf('cust_%04d', i) AS customer_id,
    [
        'Amara Okafor', 'Bruno Keller', 'Chloe Marchand', 'Devi Raman', 'Emil Sorensen',
        'Farah Haddad', 'Goran Petrov', 'Hana Sato', 'Ines Duarte', 'Jonas Lindqvist',
        'Kiri Ngata', 'Luca Ferrari', 'Mei Zhang', 'Nadia Kowalski', 'Omar Farouk'
    ][i % 15 + 1] AS name,
    CASE WHEN i % 33 <> 0 THEN printf('%s%d@example.com', lower(split_part(name, ' ', 1)), i) END AS email,
    if(i % 5 = 0, 'inactive', 'active') AS status,
    TIMESTAMP '2024-01-31 06:00:00' - to_days(i % 90) AS created_at
FROM (SELECT unnest(generate_series(1, greatest(count(*), 1500))) AS i FROM customers_raw)
