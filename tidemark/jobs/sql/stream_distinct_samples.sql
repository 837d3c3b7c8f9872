-- Each sample once.
SELECT DISTINCT sample_id, namespace, metric_name, dimensions, sampled_at, received_at, sample_value
FROM metric_samples
