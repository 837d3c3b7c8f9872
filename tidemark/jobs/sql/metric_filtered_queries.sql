-- Numbered Average and Maximum queries for the compute series of production zone a.
WITH filled AS (
    SELECT *, [pair FOR pair IN coalesce(dimensions, []) IF pair.name <> '' AND pair.value <> ''] AS pairs
    FROM metric_series
), series AS (
    SELECT * EXCLUDE (dimensions, pairs),
        list_sort(list_distinct([[other FOR other IN pairs IF other.name = pair.name][-1] FOR pair IN pairs])) AS dimensions
    FROM filled
), wanted AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY list_position) AS place
    FROM series
    WHERE namespace = 'Cloud/Compute'
        AND list_has_all(dimensions, [{'name': 'Stage', 'value': 'prod'}, {'name': 'Zone', 'value': 'a'}])
)
SELECT listing_id, list_position, statistic, 'm' || ((place - 1) * 2 + k) AS query_id, metric_name,
    map_from_entries(dimensions) AS dimensions
FROM wanted, (VALUES (1, 'Average'), (2, 'Maximum')) AS statistics (k, statistic)
