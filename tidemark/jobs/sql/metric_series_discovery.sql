-- The distinct series among the samples.
WITH filled AS (
    SELECT *, [pair FOR pair IN coalesce(dimensions, []) IF pair.name <> '' AND pair.value <> ''] AS pairs
    FROM (SELECT DISTINCT * FROM metric_samples)
), samples AS (
    SELECT * EXCLUDE (dimensions, pairs),
        list_sort(list_distinct([[other FOR other IN pairs IF other.name = pair.name][-1] FOR pair IN pairs])) AS dimensions
    FROM filled
)
SELECT namespace, metric_name, dimensions, count(*) AS samples,
    min(sampled_at) AS first_sampled_at, max(sampled_at) AS last_sampled_at
FROM samples
GROUP BY ALL
