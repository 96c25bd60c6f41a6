-- Like assessed_texts, with the deployed model deciding what the word lists leave neutral.
WITH ruled AS (
    SELECT *,
        CASE WHEN sentiment <> 'neutral' THEN 'lexicon' WHEN EXISTS (FROM model_terms) THEN 'model' ELSE 'default' END
            AS decided_by
    FROM ${assessed_texts}
)
SELECT * FROM ruled WHERE decided_by <> 'model'
UNION ALL BY NAME
SELECT ruled.* EXCLUDE (judged, sentiment, sentiment_confidence, p_negative, p_neutral, p_positive), verdicts.*
FROM ruled JOIN ${model_verdicts} AS verdicts ON ruled.judged = verdicts.judged
WHERE decided_by = 'model'
