WITH raw AS (SELECT NULL::BIGINT AS file_id, * FROM raw_reviews)
SELECT * EXCLUDE (file_id) FROM ${usable_reviews}
