-- Every distinct record with the UTC day on which it landed.
SELECT DISTINCT record_id, to_timestamp(floor(epoch(landed_at) / 86400) * 86400) AS slice_start,
    slice_start + to_seconds(86400) AS slice_end, payload
FROM custom_records
