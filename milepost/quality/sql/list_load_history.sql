SELECT row_number() OVER (ORDER BY load_timestamp DESC, log_id DESC) AS list_position, *
FROM ingestion_logs
