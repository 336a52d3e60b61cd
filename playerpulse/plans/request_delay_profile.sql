-- Reference SQL (DuckDB) of the request_delay_profile job.
WITH d AS (SELECT DISTINCT ON (request_id) request_id, received_at, sent_at FROM score_requests ORDER BY request_id),
e AS (SELECT *, epoch_us(received_at) - epoch_us(sent_at) AS delay,
  CASE WHEN sent_at IS NULL THEN 'unknown'
       WHEN epoch_us(received_at) - epoch_us(sent_at) < 0 THEN 'negative'
       WHEN epoch_us(received_at) - epoch_us(sent_at) <= 1000000 THEN 'up_to_1s'
       WHEN epoch_us(received_at) - epoch_us(sent_at) <= 60000000 THEN 'up_to_1min'
       WHEN epoch_us(received_at) - epoch_us(sent_at) <= 3600000000 THEN 'up_to_1h'
       WHEN epoch_us(received_at) - epoch_us(sent_at) <= 86400000000 THEN 'up_to_1d'
       ELSE 'over_1d' END AS delay_bucket FROM d),
g AS (SELECT delay_bucket, count(*) AS requests, max(delay) / 1e6 AS max_delay_seconds FROM e GROUP BY delay_bucket)
SELECT CAST(list_position(['unknown', 'negative', 'up_to_1s', 'up_to_1min', 'up_to_1h', 'up_to_1d', 'over_1d'], delay_bucket) AS INTEGER) AS bucket_order,
  delay_bucket, requests, requests / sum(requests) OVER () AS share, max_delay_seconds
FROM g
