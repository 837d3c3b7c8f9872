-- Statistics per series and two-minute period, over samples received within five minutes of its end.
WITH filled AS (
    SELECT *, [pair FOR pair IN coalesce(dimensions, []) IF pair.name <> '' AND pair.value <> ''] AS pairs
    FROM (SELECT DISTINCT * FROM metric_samples)
), samples AS (
    SELECT * EXCLUDE (dimensions, pairs),
        list_sort(list_distinct([[other FOR other IN pairs IF other.name = pair.name][-1] FOR pair IN pairs])) AS dimensions
    FROM filled
)
SELECT namespace, metric_name, dimensions, to_timestamp(floor(epoch(sampled_at) / 120) * 120) AS period_start,
    count(*) AS sample_count, sum(sample_value) AS total, avg(sample_value) AS average,
    min(sample_value) AS minimum, max(sample_value) AS maximum
FROM samples
WHERE isfinite(sample_value) AND received_at <= period_start + to_seconds(120 + 300)
GROUP BY ALL
