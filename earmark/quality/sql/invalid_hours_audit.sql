SELECT states[1] AS hours_state, states[2] AS long_hours_state, count(*) AS sessions
FROM (
    SELECT [
        CASE
            WHEN amount IS NULL THEN 'null'
            WHEN isnan(amount) THEN 'nan'
            WHEN amount < 0 THEN 'negative'
            WHEN amount > 24 THEN 'too_long'
            ELSE 'ok'
        END
        FOR amount IN ["hours", hours_sessions_long]
    ] AS states
    FROM sessions
)
WHERE states <> ['ok', 'ok']
GROUP BY ALL
