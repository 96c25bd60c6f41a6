WITH marked AS (
    SELECT *, coalesce(created_at > lag(created_at) OVER alike + INTERVAL 60 SECOND, true) AS starts_chain
    FROM support_tickets
    WINDOW alike AS (
        PARTITION BY airline, department, issue_description, original_review ORDER BY created_at, ticket_id
    )
)
SELECT ticket_id, last_value(if(starts_chain, ticket_id, NULL) IGNORE NULLS) OVER alike AS original_ticket_id,
    airline, status,
    date_diff('microsecond', max(if(starts_chain, created_at, NULL)) OVER alike, created_at) / 1e6 AS seconds_after
FROM marked
WINDOW alike AS (PARTITION BY airline, department, issue_description, original_review ORDER BY created_at, ticket_id)
QUALIFY NOT starts_chain
