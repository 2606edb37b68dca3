SELECT *, false AS is_new FROM wh_lookup WHERE table_name IN ('country', 'segment', 'ship_mode')
UNION ALL
SELECT table_name, coalesce(last_id, 0) + row_number() OVER (PARTITION BY table_name ORDER BY place), member_name, true
FROM (VALUES
    ('country', 1, 'United States'),
    ('segment', 1, 'Consumer'), ('segment', 2, 'Corporate'), ('segment', 3, 'Home Office'),
    ('ship_mode', 1, 'Standard Class'), ('ship_mode', 2, 'Second Class'), ('ship_mode', 3, 'First Class'), ('ship_mode', 4, 'Same Day')
) AS standard (table_name, place, member_name)
ANTI JOIN wh_lookup USING (table_name, member_name)
LEFT JOIN (SELECT table_name, max(member_id) AS last_id FROM wh_lookup GROUP BY ALL) USING (table_name)
