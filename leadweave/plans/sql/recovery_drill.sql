WITH totals AS {{control_totals}}
SELECT attempt, stage, outcome, CASE
    WHEN outcome IN ('failed', 'not_run') THEN NULL
    WHEN stage = 'checks' THEN 8
    ELSE (SELECT sum(row_count) FROM totals WHERE layer = if(stage IN ('marts', 'publish'), 'mart', stage))
END::BIGINT AS row_count
FROM (VALUES
    (1, 'staging', 'done'), (1, 'intermediate', 'done'), (1, 'checks', 'done'),
    (1, 'marts', 'failed'), (1, 'publish', 'not_run'),
    (2, 'staging', 'reused'), (2, 'intermediate', 'reused'), (2, 'checks', 'reused'),
    (2, 'marts', 'done'), (2, 'publish', 'done')
) entries (attempt, stage, outcome)
