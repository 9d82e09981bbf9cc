-- Reference result of normalize_procurements for DuckDB over the input tables as views.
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
)
SELECT * FROM procurements
