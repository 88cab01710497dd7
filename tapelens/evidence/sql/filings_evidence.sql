WITH hits AS (
    SELECT *, row_number() OVER (
               PARTITION BY symbol
               ORDER BY if(isnan(relevance), NULL, relevance) DESC NULLS LAST, filing_id) AS hit
    FROM (SELECT DISTINCT * FROM filings)
    WHERE filed_on BETWEEN '2025-03-06' AND '2025-03-13'
      AND form_type IN ('4', '8-K', '4/A', '8-K/A')
    QUALIFY hit <= 10
)
SELECT symbol, count(hit)::INT AS total_filings,
       (count(*) FILTER (form_type = '4'))::INT AS form4_count,
       (count(*) FILTER (form_type = '8-K'))::INT AS form8k_count,
       form4_count > 0 AS has_insider_activity,
       form8k_count > 0 AS has_material_events,
       coalesce(string_agg(filing_id, ',' ORDER BY hit) FILTER (form_type = '4'), '') AS form4_ids,
       coalesce(string_agg(filing_id, ',' ORDER BY hit) FILTER (form_type = '8-K'), '')
           AS form8k_ids,
       if(total_filings > 0,
          format('FOUND: {} insider trades, {} material events', form4_count, form8k_count),
          'No recent filings found') AS assessment
FROM (SELECT symbol FROM watchlist UNION SELECT symbol FROM filings)
LEFT JOIN hits USING (symbol)
GROUP BY symbol
