-- The member records that a run before the last quarter of 2024 saw.
SELECT * FROM raw_member_feed WHERE ingestion_timestamp < TIMESTAMP '2024-10-01'
