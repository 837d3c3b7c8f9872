-- Five statistics per series and five-minute period.
WITH filled AS (
    SELECT *, [pair FOR pair IN coalesce(dimensions, []) IF pair.name <> '' AND pair.value <> ''] AS pairs
    FROM (SELECT DISTINCT * FROM metric_samples)
), samples AS (
    SELECT * EXCLUDE (dimensions, pairs),
        list_sort(list_distinct([[other FOR other IN pairs IF other.name = pair.name][-1] FOR pair IN pairs])) AS dimensions
    FROM filled
), periods AS (
    SELECT namespace, metric_name, dimensions, to_timestamp(floor(epoch(sampled_at) / 300) * 300) AS "timestamp",
        [avg(sample_value), sum(sample_value), count(*), max(sample_value), min(sample_value)] AS figures
    FROM samples
    WHERE sampled_at IS NOT NULL AND isfinite(sample_value)
    GROUP BY ALL
)
SELECT * EXCLUDE (figures), unnest(['Average', 'Sum', 'SampleCount', 'Maximum', 'Minimum']) AS statistic,
    unnest(figures) AS "value"
FROM periods
