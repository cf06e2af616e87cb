-- Calls that reached the feed more than 7 days after midnight of the visit day.
WITH v AS (SELECT DISTINCT call_id, rep_id, call_date, received_at FROM calls WHERE call_date IS NOT NULL),
d AS (SELECT *, epoch_us(received_at) - epoch_us(call_date::TIMESTAMP) AS us FROM v)
SELECT call_id, rep_id, call_date, received_at, floor(us / 86400000000)::BIGINT AS delay_days
FROM d WHERE us > 7 * 86400000000
