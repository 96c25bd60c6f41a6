SELECT DISTINCT * FROM holdout_predictions WHERE label IN (0, 1, 2) AND prediction IN (0, 1, 2)
