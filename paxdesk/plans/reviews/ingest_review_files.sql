WITH files AS (
    SELECT file_id, [
        [
            nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(regexp_replace(line, '\r$', '') || ',', '((?:[^",]|"[^"]*")*),', 1)
        ]
        FOR line IN regexp_extract_all(csv_text, '(?:[^"\n]|"[^"]*")+') IF line <> chr(13)
    ] AS records
    FROM review_files
),
cells AS (
    SELECT file_id, map(header, record) AS cell
    FROM (SELECT file_id, records[1] AS header, unnest(records[2:]) AS record FROM files)
    WHERE len(record) = len(header) AND list_has_all(header, ['text', 'airline', 'airline_sentiment', 'negativereason'])
)
SELECT file_id,
    TRY_CAST(regexp_extract(cell['tweet_id'], '^-?\d+$') AS BIGINT) AS tweet_id,
    cell['airline'] AS airline,
    cell['airline_sentiment'] AS airline_sentiment,
    TRY_CAST(regexp_extract(cell['airline_sentiment_confidence'], '^[+-]?[\d.]+([eE][+-]?\d\d?)?$') AS DOUBLE)
        AS airline_sentiment_confidence,
    cell['negativereason'] AS negativereason,
    cell['text'] AS text,
    make_timestamp(epoch_us(try_strptime(
        regexp_extract(cell['tweet_created'], '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4}$'), '%Y-%m-%d %H:%M:%S %z'
    ))) AS tweet_created
FROM cells
