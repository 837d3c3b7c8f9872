-- Holes of more than five minutes in each series of averages.
WITH statistics (k, statistic) AS (
    VALUES (1, 'Average'), (2, 'Sum'), (3, 'SampleCount'), (4, 'Maximum'), (5, 'Minimum')
), positions AS (
    SELECT s.*, statistic, r.* EXCLUDE (listing_id),
        unnest(generate_series(1, least(coalesce(len(point_times), 0), coalesce(len(point_values), 0)))) AS place
    FROM metric_series s, statistics, metric_results r
    WHERE r.listing_id = s.listing_id AND r.query_id = 'm' || ((s.list_position - 1) * 5 + k)
), points AS (
    SELECT *, point_times[place] AS "timestamp", point_values[place] AS "value" FROM positions
), present AS (
    SELECT DISTINCT listing_id, list_position, "timestamp"
    FROM points
    WHERE statistic = 'Average' AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
)
SELECT listing_id, list_position, "timestamp" + to_seconds(300) AS gap_start,
    lead("timestamp") OVER (PARTITION BY listing_id, list_position ORDER BY "timestamp") AS gap_end,
    ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 300e6)::BIGINT AS missing_periods
FROM present
QUALIFY gap_end > gap_start
