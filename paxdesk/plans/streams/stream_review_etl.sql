WITH raw AS ${ingest_review_files}
SELECT * FROM ${usable_reviews}
