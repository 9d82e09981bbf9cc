-- Reference result of reduction_summary for DuckDB over the input tables as views.
WITH procurements AS (
    SELECT NULLIF(trim(procurement_id), '') AS procurement_id, NULLIF(trim(ikz), '') AS ikz, NULLIF(trim(law), '') AS law,
           NULLIF(trim(procurement_method), '') AS procurement_method, NULLIF(regexp_replace(customer_inn, '[^0-9]', '', 'g'), '') AS customer_inn,
           NULLIF(trim(customer_name), '') AS customer_name, NULLIF(trim(subject), '') AS subject, NULLIF(trim(okpd2), '') AS okpd2,
           CASE WHEN regexp_full_match(trim(published_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+[0-9]{2}:[0-9]{2})?') THEN timezone('UTC', try_cast(trim(published_at) AS TIMESTAMPTZ)) WHEN regexp_full_match(trim(published_at), '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(published_at), '%d.%m.%Y %H:%M:%S') END AS published_at,
           CASE WHEN regexp_full_match(replace(replace(nmck, ' ', ''), ',', '.'), '[0-9]+(\.[0-9]+)?') THEN try_cast(replace(replace(nmck, ' ', ''), ',', '.') AS DECIMAL(18,2)) END AS nmck,
           NULLIF(trim(region), '') AS region, batch_id AS source_batch_id, NULLIF(trim(source_document_id), '') AS source_document_id
    FROM procurements_raw
    WHERE NULLIF(trim(procurement_id), '') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY NULLIF(trim(procurement_id), '') ORDER BY batch_id DESC, raw_payload DESC NULLS LAST) = 1
),
participations AS (
    SELECT NULLIF(trim(procurement_id), '') AS procurement_id, regexp_replace(participant_inn, '[^0-9]', '', 'g') AS participant_inn,
           NULLIF(trim(role), '') AS role,
           CASE WHEN lower(trim(admitted)) IN ('true', 'да', '1') THEN true
                WHEN lower(trim(admitted)) IN ('false', 'нет', '0') THEN false END AS admitted,
           CASE WHEN regexp_full_match(trim(rank), '[0-9]+') THEN try_cast(trim(rank) AS INTEGER) END AS rank,
           CASE WHEN regexp_full_match(replace(replace(final_price, ' ', ''), ',', '.'), '[0-9]+(\.[0-9]+)?') THEN try_cast(replace(replace(final_price, ' ', ''), ',', '.') AS DECIMAL(18,2)) END AS final_price,
           NULLIF(trim(result), '') AS result, batch_id AS source_batch_id, NULLIF(trim(source_document_id), '') AS source_document_id
    FROM participants_raw
    WHERE regexp_full_match(regexp_replace(participant_inn, '[^0-9]', '', 'g'), '[0-9]{10}|[0-9]{12}')
      AND NULLIF(trim(procurement_id), '') IN (SELECT procurement_id FROM procurements)
    QUALIFY row_number() OVER (PARTITION BY NULLIF(trim(procurement_id), ''), regexp_replace(participant_inn, '[^0-9]', '', 'g')
                               ORDER BY batch_id DESC, raw_payload DESC NULLS LAST) = 1
),
price_metrics AS (
    SELECT p.procurement_id, p.participant_inn, q.nmck, p.final_price,
           CAST(q.nmck - p.final_price AS DECIMAL(19,2)) AS reduction_rub,
           CAST(q.nmck - p.final_price AS DOUBLE) * 100 / CAST(q.nmck AS DOUBLE) AS reduction_pct,
           CAST(p.final_price AS DOUBLE) * 100 / CAST(q.nmck AS DOUBLE) AS final_to_initial_pct,
           coalesce(contains(lower(p.role), 'победитель'), false) AS winner_flag,
           coalesce(starts_with(trim(lower(p.role)), 'победитель'), false) AS strict_winner_flag
    FROM participations p JOIN procurements q USING (procurement_id)
    WHERE q.nmck IS NOT NULL AND p.final_price IS NOT NULL AND q.nmck <> 0
),
m AS (SELECT m.*, q.region FROM price_metrics m JOIN procurements q USING (procurement_id)),
src AS (
    SELECT q.region FROM participations p JOIN procurements q USING (procurement_id)
    WHERE p.procurement_id IN (SELECT procurement_id FROM price_metrics)
),
dist AS (
    SELECT 'region' AS scope, region, count(*) AS priced_rows, count(DISTINCT procurement_id) AS procurements,
           min(reduction_pct) AS min_pct, quantile_cont(reduction_pct, 0.25) AS q1_pct,
           quantile_cont(reduction_pct, 0.5) AS median_pct, avg(reduction_pct) AS mean_pct,
           quantile_cont(reduction_pct, 0.75) AS q3_pct, max(reduction_pct) AS max_pct,
           count(*) FILTER (WHERE winner_flag) AS winners, count(*) FILTER (WHERE NOT winner_flag) AS others
    FROM m GROUP BY region
    UNION ALL
    SELECT 'all', NULL, count(*), count(DISTINCT procurement_id), min(reduction_pct),
           quantile_cont(reduction_pct, 0.25), quantile_cont(reduction_pct, 0.5), avg(reduction_pct),
           quantile_cont(reduction_pct, 0.75), max(reduction_pct),
           count(*) FILTER (WHERE winner_flag), count(*) FILTER (WHERE NOT winner_flag)
    FROM m
),
src_counts AS (
    SELECT 'region' AS scope, region, count(*) AS source_rows FROM src GROUP BY region
    UNION ALL SELECT 'all', NULL, count(*) FROM src
)
SELECT d.scope, d.region, s.source_rows, d.priced_rows, d.procurements, d.min_pct, d.q1_pct, d.median_pct,
       d.mean_pct, d.q3_pct, d.max_pct, d.winners, d.others
FROM dist d LEFT JOIN src_counts s ON d.scope = s.scope AND d.region IS NOT DISTINCT FROM s.region
