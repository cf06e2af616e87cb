-- Late arrivals and worst delay per visit month.
WITH v AS (SELECT DISTINCT call_id, call_date, received_at FROM calls WHERE call_date IS NOT NULL),
d AS (SELECT strftime(call_date, '%Y-%m') AS month, epoch_us(received_at) - epoch_us(call_date::TIMESTAMP) AS us FROM v)
SELECT month, count(*) AS calls, count(*) FILTER (WHERE us > 7 * 86400000000) AS late_calls,
       floor(max(us) / 86400000000)::BIGINT AS max_delay_days
FROM d GROUP BY month
