-- The deployed model's verdict on each distinct value of "judged" in the enclosing query's table "texts".
WITH worded AS (
    SELECT judged, regexp_extract_all(lower(judged), '[\p{L}\p{N}_]{2,}') AS w FROM (SELECT DISTINCT judged FROM texts)
),
weighted AS (
    SELECT judged, (1 + ln(count(*))) * idf AS weight, coef_negative, coef_neutral, coef_positive
    FROM (SELECT judged, unnest(w || [w[i] || ' ' || w[i + 1] FOR i IN range(1, len(w))]) AS term FROM worded)
    JOIN model_terms USING (term)
    GROUP BY judged, term, idf, coef_negative, coef_neutral, coef_positive
),
summed AS (
    SELECT judged, count(weight)::INT AS known_terms, nullif(sqrt(sum(weight * weight)), 0) AS norm,
        [sum(weight * coef_negative), sum(weight * coef_neutral), sum(weight * coef_positive)] AS products,
        (SELECT [coef_negative, coef_neutral, coef_positive] FROM model_terms WHERE term = '') AS intercepts
    FROM worded LEFT JOIN weighted USING (judged)
    GROUP BY judged
),
scored AS (
    SELECT *, [coalesce(intercepts[c], 0) + coalesce(products[c] / norm, 0) FOR c IN [1, 2, 3]] AS s FROM summed
),
raised AS (SELECT *, [exp(score - list_max(s)) FOR score IN s] AS odds FROM scored)
SELECT judged, known_terms, ['negative', 'neutral', 'positive'][list_position(s, list_max(s))] AS sentiment,
    round(1 / list_sum(odds), 4) AS sentiment_confidence, round(odds[1] / list_sum(odds), 4) AS p_negative,
    round(odds[2] / list_sum(odds), 4) AS p_neutral, round(odds[3] / list_sum(odds), 4) AS p_positive
FROM raised
