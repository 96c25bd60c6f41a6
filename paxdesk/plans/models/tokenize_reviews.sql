SELECT tweet_id, label,
    [token FOR token IN string_split(clean_text, ' ') IF NOT list_contains(stop_list, token)] AS tokens,
    len(tokens)::INT AS n_tokens, word_count - n_tokens AS n_removed
FROM ${clean_reviews}, (SELECT coalesce(list(lower(word)), []) AS stop_list FROM stop_words)
