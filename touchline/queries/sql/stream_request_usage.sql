SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, caller,
       count(*) AS requests, count(*) - count(size) AS malformed_requests,
       coalesce(sum(size), 0)::BIGINT AS records
FROM (
    SELECT *, if(json_valid(payload), payload, NULL) -> '$.dataframe_records' AS body,
           if(json_type(body) = 'ARRAY', json_array_length(body), NULL) AS size
    FROM (SELECT DISTINCT * FROM scoring_requests)
)
GROUP BY hour_start, caller
