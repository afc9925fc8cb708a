SELECT origin, time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (items IS NULL) AS failed, count(*) FILTER (len(items) = 0) AS empty_responses,
       coalesce(sum(len(items)), 0)::BIGINT AS offers, failed / responses AS failure_rate
FROM {{offer_arrays}}
GROUP BY origin, window_start
