-- Reference result of bid_trajectories for DuckDB over the input tables as views.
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
participant_keys AS (
    SELECT DISTINCT regexp_replace(participant_inn, '[^0-9]', '', 'g') AS participant_inn FROM participants_raw
    WHERE regexp_full_match(regexp_replace(participant_inn, '[^0-9]', '', 'g'), '[0-9]{10}|[0-9]{12}')
),
bids AS (
    SELECT NULLIF(trim(bid_id), '') AS bid_id, trim(procurement_id) AS procurement_id, regexp_replace(participant_inn, '[^0-9]', '', 'g') AS participant_inn,
           CASE WHEN regexp_full_match(trim(submitted_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+[0-9]{2}:[0-9]{2})?') THEN timezone('UTC', try_cast(trim(submitted_at) AS TIMESTAMPTZ)) WHEN regexp_full_match(trim(submitted_at), '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(submitted_at), '%d.%m.%Y %H:%M:%S') END AS submitted_at, CASE WHEN regexp_full_match(replace(replace(price, ' ', ''), ',', '.'), '[0-9]+(\.[0-9]+)?') THEN try_cast(replace(replace(price, ' ', ''), ',', '.') AS DECIMAL(18,2)) END AS price,
           CASE WHEN regexp_full_match(trim(step_number), '[0-9]+') THEN try_cast(trim(step_number) AS INTEGER) END AS step_number,
           NULLIF(trim(stage), '') AS stage, batch_id AS source_batch_id, NULLIF(trim(source_document_id), '') AS source_document_id
    FROM bids_raw
    WHERE NULLIF(trim(bid_id), '') IS NOT NULL
      AND trim(procurement_id) IN (SELECT procurement_id FROM procurements)
      AND regexp_replace(participant_inn, '[^0-9]', '', 'g') IN (SELECT participant_inn FROM participant_keys)
    QUALIFY row_number() OVER (PARTITION BY NULLIF(trim(bid_id), '') ORDER BY batch_id DESC, raw_payload DESC NULLS LAST) = 1
),
b AS (SELECT * FROM bids WHERE submitted_at IS NOT NULL),
per AS (
    SELECT procurement_id, participant_inn, count(*) AS bid_count, min(submitted_at) AS first_bid_at,
           max(submitted_at) AS last_bid_at, arg_max_null(price, (submitted_at, bid_id)) AS last_price,
           arg_max_null(step_number, (submitted_at, bid_id)) AS last_step_number
    FROM b GROUP BY 1, 2
),
ranked AS (
    SELECT per.*, min(first_bid_at) OVER (PARTITION BY procurement_id) AS start,
           rank() OVER (PARTITION BY procurement_id ORDER BY last_price ASC NULLS LAST) AS rk
    FROM per
)
SELECT r.procurement_id, r.participant_inn, r.bid_count, r.first_bid_at, r.last_bid_at, r.last_price,
       CASE WHEN q.nmck <> 0 THEN CAST(q.nmck - r.last_price AS DOUBLE) / CAST(q.nmck AS DOUBLE) * 100 END AS final_reduction_pct,
       (epoch_us(r.first_bid_at) - epoch_us(r.start)) / 1e6 AS seconds_to_first_bid, r.last_step_number,
       CASE WHEN r.last_price IS NOT NULL THEN r.rk END AS place
FROM ranked r LEFT JOIN procurements q USING (procurement_id)
