-- The rows of the enclosing query's table "texts" with the verdict of the word lists on their column "judged".
WITH spaced AS (
    SELECT *, ' ' || regexp_replace(lower(judged), '[^\p{L}\p{N}_-]', ' ', 'g') || ' ' AS padded FROM texts
),
counted AS (
    SELECT * EXCLUDE (padded), [
        len([
            word FOR word IN string_split(word_list, ' ')
            IF contains(padded, ' ' || word || ' ') OR contains(padded, '-' || word || ' ')
                OR contains(padded, ' ' || word || '-') OR contains(padded, '-' || word || '-')
        ])::INT
        FOR word_list IN [
            'helpful great awesome polite friendly good loved fast thanks thank impressed wonderful amazing kind best',
            'delayed delay lost damaged broken rude cancelled cancel terrible worst unacceptable error nightmare '
                || 'fail strangled hate stranded sucks',
            'flight delays cancellations aircraft maintenance runway tarmac wait times missed connections',
            'lost luggage damaged baggage missing suitcases baggage claim carousel',
            'flight booking issues ticket cancellation double credit card charges refund requests seat changes',
            'flight attendant conduct rude staff unhelpful gate agents customer service quality',
            'in-flight meals food quality seat comfort legroom cabin temperature onboard wifi entertainment screens',
            'website crash mobile app errors online check-in bug boarding pass kiosk failure'
        ]
    ] AS hits
    FROM spaced
)
SELECT * EXCLUDE (hits),
    hits[1] AS positive_hits,
    hits[2] AS negative_hits,
    CASE sign(hits[1]) - sign(hits[2]) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative' ELSE 'neutral' END AS sentiment,
    if(sentiment = 'neutral', 0.70, [0.85, 0.95, 0.98][least(hits[1] + hits[2], 3)])::DOUBLE AS sentiment_confidence,
    CASE sentiment WHEN 'negative' THEN sentiment_confidence WHEN 'neutral' THEN 0.20 ELSE 0.05 END AS p_negative,
    if(sentiment = 'neutral', 0.65, 0.10)::DOUBLE AS p_neutral,
    CASE sentiment WHEN 'positive' THEN sentiment_confidence WHEN 'neutral' THEN 0.15 ELSE 0.05 END AS p_positive,
    [
        'Flight Operations', 'Baggage Services', 'Reservations & Ticketing', 'Customer Experience',
        'In-flight Services', 'Digital Support'
    ] AS departments,
    hits[3:] AS anchor_hits,
    list_max(anchor_hits) AS best_hits,
    if(best_hits = 0, 'Customer Experience', departments[list_position(anchor_hits, best_hits)]) AS department,
    [0.65, 0.82, 0.94, 0.95][least(best_hits, 3) + 1]::DOUBLE AS department_confidence
FROM counted
