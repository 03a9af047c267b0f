-- Each request once.
SELECT DISTINCT ON (request_id) * FROM txn_records
