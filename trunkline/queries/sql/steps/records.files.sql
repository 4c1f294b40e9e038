SELECT * FROM call_records
