-- The last fetched value of every point.
WITH filled AS (
    SELECT *, [pair FOR pair IN coalesce(dimensions, []) IF pair.name <> '' AND pair.value <> ''] AS pairs
    FROM metric_series
), series AS (
    SELECT * EXCLUDE (dimensions, pairs),
        list_sort(list_distinct([[other FOR other IN pairs IF other.name = pair.name][-1] FOR pair IN pairs])) AS dimensions
    FROM filled
), statistics (k, statistic) AS (
    VALUES (1, 'Average'), (2, 'Sum'), (3, 'SampleCount'), (4, 'Maximum'), (5, 'Minimum')
), positions AS (
    SELECT s.*, statistic, r.* EXCLUDE (listing_id),
        unnest(generate_series(1, least(coalesce(len(point_times), 0), coalesce(len(point_values), 0)))) AS place
    FROM series s, statistics, metric_results r
    WHERE r.listing_id = s.listing_id AND r.query_id = 'm' || ((s.list_position - 1) * 5 + k)
), points AS (
    SELECT *, point_times[place] AS "timestamp", point_values[place] AS "value" FROM positions
)
SELECT region, namespace, metric_name, dimensions, statistic, "timestamp", "value", unit
FROM points
WHERE "timestamp" IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY region, namespace, metric_name, dimensions, statistic, "timestamp"
    ORDER BY fetched_at DESC, result_id DESC, place DESC) = 1
