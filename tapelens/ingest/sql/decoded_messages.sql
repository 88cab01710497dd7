-- uses: topic
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload::JSON END AS doc
    FROM topic
),
members AS (
    SELECT *,
           [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
            FOR v IN json_extract(doc, ['symbol', 'sector', 'source', 'bar_time', 'fetched_at'])
           ] AS texts,
           [CASE WHEN json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                  AND isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END
            FOR v IN json_extract(doc, ['open', 'high', 'low', 'close', 'market_price'])
           ] AS numbers,
           [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v AS BIGINT) END
            FOR v IN json_extract(doc, ['volume', 'market_volume'])
           ] AS integers
    FROM documents
),
timed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(
                     t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                 THEN TRY_CAST(t AS TIMESTAMPTZ) END
            FOR t IN texts[4:5]] AS times
    FROM members
)
SELECT message_id, received_at, texts[1] AS symbol, texts[2] AS sector,
       numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price,
       numbers[4] AS close_price, integers[1] AS volume, numbers[5] AS market_price,
       integers[2] AS market_volume, times[1] AS source_bar_time, times[2] AS fetched_at,
       texts[3] AS quote_source, message_key, payload,
       CASE WHEN doc IS NULL THEN 'not_json_object'
            WHEN texts[1] IS NULL OR length(texts[1]) NOT BETWEEN 1 AND 10 THEN 'bad_symbol'
            WHEN times[2] IS NULL THEN 'bad_fetched_at'
       END AS reason
FROM timed
