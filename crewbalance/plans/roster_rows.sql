-- The cleaned roster.
SELECT * EXCLUDE (listing, status) FROM listed_rows WHERE listing = 'roster'
