SELECT town, count(*) AS count
FROM raw_sales GROUP BY town
ORDER BY count DESC, town NULLS LAST
LIMIT 5
