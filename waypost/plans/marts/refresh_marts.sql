SELECT 'users' AS mart, 1 AS run_order, count(*) AS row_count, count(DISTINCT user_id) AS subject_count
FROM user_marts WHERE NOT with_feed
UNION ALL SELECT 'zones', 2, count(*), count(DISTINCT zone_id) FROM zone_marts WHERE NOT with_feed
UNION ALL SELECT 'friends', 3, coalesce(sum(join_pairs), 0)::BIGINT, count(DISTINCT user_left) FROM suggestions
