-- Deliveries, messages and faults per day.
-- uses: typed_messages
SELECT sent_day, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
    count(*) - count(sent_at) AS malformed,
    count(sent_at) FILTER ((login_time <= logout_time) IS NOT TRUE) AS invalid_sessions,
    count(sent_at) FILTER ((price > 0) IS NOT TRUE) AS invalid_prices,
    count(sent_at) FILTER (
        (lower(purchase_status) IN ('pending', 'completed', 'failed')) IS NOT TRUE)
        AS invalid_statuses,
    count(*) FILTER (sent_at > logout_time + INTERVAL 24 HOUR) AS late_messages
FROM (
    SELECT message_id, sent_at::DATE AS sent_day, count(*) AS deliveries
    FROM api_messages GROUP BY ALL)
LEFT JOIN typed_messages USING (message_id)
GROUP BY sent_day
