-- One row per clause of the column "text" of the enclosing query's table "reviews".
-- In the patterns, "~" stands for a Unicode white space character or an information separator.
WITH cut AS (
    SELECT *, list_filter([
        regexp_replace(regexp_replace(regexp_replace(
            piece, '^[@,.\t-\r\x1C-\x1F\x85\p{Z}-]+', ''),
            '@[\p{L}\p{N}_]+', '', 'g'),
            replace('^~+|~+$', '~', '[\t-\r\x1C-\x1F\x85\p{Z}]'), '', 'g')
        FOR piece IN regexp_split_to_array(text, replace(
            '(?i)~*;~*|~*,~*(?:but|however|although|while|and|yet)~*'
                || '|~+(?:but|however|although|while|and~+you|and~+they|and~+we|and~+my|and~+the)~*|\. |\n+',
            '~', '[\t-\r\x1C-\x1F\x85\p{Z}]'
        ))
    ], lambda piece: length(piece) > 5) AS kept
    FROM reviews
),
listed AS (
    SELECT * EXCLUDE (kept),
        if(len(kept) > 0, kept, [
            regexp_replace(text, replace('^~+|~+$', '~', '[\t-\r\x1C-\x1F\x85\p{Z}]'), '', 'g')
        ]) AS clauses
    FROM cut
)
SELECT * EXCLUDE (clauses), unnest(range(len(clauses)))::INT AS clause_idx, unnest(clauses) AS issue_description
FROM listed
