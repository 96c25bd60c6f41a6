WITH raw AS ${ingest_review_files}
SELECT * EXCLUDE (file_id) FROM ${usable_reviews}
