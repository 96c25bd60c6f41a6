SELECT lower(airline_clean) AS tenant, * FROM ${clean_reviews}
