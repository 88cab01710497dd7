-- uses: anomaly_backfill
SELECT a.symbol, bar_time, anomaly_type,
       count(*) FILTER (form_type = '4') AS form4_count,
       count(*) FILTER (form_type = '8-K') AS form8k_count,
       first(filing_id ORDER BY filed_on DESC, filing_id) AS latest_filing_id,
       min(anomaly_date - filed_on)::INT AS days_since_filing
FROM anomaly_backfill AS a
LEFT JOIN (SELECT DISTINCT * FROM filings WHERE form_type IN ('4', '8-K')) AS f
    ON f.symbol = a.symbol AND filed_on BETWEEN anomaly_date - 7 AND anomaly_date
GROUP BY ALL
