SELECT 'positive' AS polarity, unnest(string_split(
    'helpful great awesome polite friendly good loved fast thanks thank impressed wonderful amazing kind best', ' '
)) AS word
UNION ALL
SELECT 'negative', unnest(string_split(
    'delayed delay lost damaged broken rude cancelled cancel terrible worst unacceptable error nightmare '
        || 'fail strangled hate stranded sucks', ' '
))
