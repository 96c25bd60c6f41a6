-- The rows of the enclosing query's table "assessed" with their priority.
SELECT *, sentiment = 'negative' AS is_actionable,
    CASE
        WHEN sentiment <> 'negative' THEN 'LOW'
        WHEN regexp_matches(lower(judged), 'stranded|hotel|missed connection|emergency|cancelled flight|furious|police')
            THEN 'URGENT'
        WHEN contains(lower(judged), 'delay') AND regexp_matches(lower(judged), '[5-8] hour|overnight') THEN 'URGENT'
        WHEN department IN ('Flight Operations', 'Baggage Services', 'Reservations & Ticketing') AND (
            sentiment_confidence > 0.85::DOUBLE OR regexp_matches(
                lower(judged),
                'lost luggage|lost bag|damaged bag|broken suitcase|refund|double charge|charged twice|rude|harassed'
            )
        ) THEN 'HIGH'
        WHEN department = 'Customer Experience'
            AND regexp_matches(lower(judged), 'rude|harassed|unprofessional|screamed') THEN 'HIGH'
        ELSE 'MEDIUM'
    END AS priority
FROM assessed
