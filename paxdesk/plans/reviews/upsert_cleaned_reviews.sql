WITH winning AS (
    SELECT incoming.* EXCLUDE (file_id), file_id AS source_file_id
    FROM ${stream_review_etl} AS incoming JOIN review_files USING (file_id)
    WHERE tweet_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY tweet_id ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT *, NULL::BIGINT AS source_file_id FROM ${clean_reviews} WHERE tweet_id NOT IN (SELECT tweet_id FROM winning)
UNION ALL
SELECT * FROM winning
