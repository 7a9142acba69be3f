-- The cleaned status list.
SELECT crew_id, period, status FROM listed_rows WHERE listing = 'status'
