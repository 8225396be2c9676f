-- Streaming the loads gives the same table as applying them in order.
-- uses: upsert_sessions
SELECT * FROM upsert_sessions
