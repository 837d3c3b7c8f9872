-- Hourly statistics from the last finite fetch of each five-minute point.
WITH statistics (k, statistic) AS (
    VALUES (1, 'Average'), (2, 'Sum'), (3, 'SampleCount'), (4, 'Maximum'), (5, 'Minimum')
), positions AS (
    SELECT s.*, statistic, r.* EXCLUDE (listing_id),
        unnest(generate_series(1, least(coalesce(len(point_times), 0), coalesce(len(point_values), 0)))) AS place
    FROM metric_series s, statistics, metric_results r
    WHERE r.listing_id = s.listing_id AND r.query_id = 'm' || ((s.list_position - 1) * 5 + k)
), points AS (
    SELECT *, point_times[place] AS "timestamp", point_values[place] AS "value" FROM positions
), latest AS (
    SELECT * FROM points
    WHERE "timestamp" IS NOT NULL AND isfinite("value")
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, list_position, statistic, "timestamp"
        ORDER BY fetched_at DESC, result_id DESC, place DESC) = 1
), periods AS (
    SELECT listing_id, list_position, "timestamp",
        max("value") FILTER (statistic = 'Sum') AS summed, max("value") FILTER (statistic = 'SampleCount') AS counted,
        max("value") FILTER (statistic = 'Maximum') AS highest, max("value") FILTER (statistic = 'Minimum') AS lowest
    FROM latest
    GROUP BY ALL
)
SELECT listing_id, list_position, to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour_start,
    count(summed + counted) AS periods,
    sum(summed) FILTER (counted IS NOT NULL) AS total,
    sum(counted) FILTER (summed IS NOT NULL) AS sample_count,
    total / nullif(sample_count, 0) AS average, max(highest) AS maximum, min(lowest) AS minimum
FROM periods
GROUP BY listing_id, list_position, hour_start
HAVING count(summed + counted) > 0
