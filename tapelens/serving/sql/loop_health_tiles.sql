WITH recent AS (
    SELECT * FROM investigation_reports
    WHERE investigated_at > TIMESTAMPTZ '2025-03-12 17:00:00+00'
)
SELECT (SELECT round(avg(steps_taken::INT * 10)) / 10 FROM recent WHERE steps_taken > 0)
           AS avg_steps,
       count(*) AS step_count,
       count(*) FILTER (s.rationale = 'override') AS override_count,
       round(1000 * override_count / nullif(step_count, 0)) / 10 AS override_rate_pct
FROM (SELECT unnest(react_steps) AS s FROM recent)
