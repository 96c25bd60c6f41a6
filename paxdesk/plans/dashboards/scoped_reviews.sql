-- Every cleaned review under its own airline and tenant, and under 'All Airlines'.
SELECT *, unnest([false, true]) AS is_total, unnest([airline_clean, 'All Airlines']) AS airline,
    unnest([lower(airline_clean), 'All Airlines']) AS scope
FROM ${clean_reviews}
