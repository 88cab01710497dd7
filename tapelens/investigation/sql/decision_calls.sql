WITH replies AS (
    SELECT call_id, trace_id, call_type[12]::INT AS step,
           regexp_replace(coalesce(response, ''), '^[\s\v\pZ]+|[\s\v\pZ]+$', '', 'g') AS reply,
           ['get_price_history', 'get_sector_peers', 'get_sec_filings', 'get_options_data'] AS tools
    FROM model_calls
    WHERE regexp_matches(call_type, '^decide-step[0-9]:')
)
SELECT *, reply ILIKE '%conclude%' AS concludes,
       [t FOR t IN tools IF contains(lower(reply), t[5:]) OR contains(t, lower(reply))] AS named,
       TRY_CAST(regexp_extract(reply, '^\+?0*([1-9][0-9]*)([\s\v\pZ]|$)', 1) AS INT) AS number
FROM replies
