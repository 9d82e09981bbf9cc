-- Reference result of customer_supplier_affiliation for DuckDB over the input tables as views.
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
contracts AS (
    SELECT NULLIF(trim(contract_id), '') AS contract_id, NULLIF(trim(procurement_id), '') AS procurement_id,
           NULLIF(regexp_replace(customer_inn, '[^0-9]', '', 'g'), '') AS customer_inn, NULLIF(regexp_replace(supplier_inn, '[^0-9]', '', 'g'), '') AS supplier_inn,
           CASE WHEN regexp_full_match(trim(contract_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00)?') THEN try_cast(substr(trim(contract_date), 1, 10) AS DATE) WHEN regexp_full_match(trim(contract_date), '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(trim(contract_date), '%d.%m.%Y')::DATE END AS contract_date, CASE WHEN regexp_full_match(replace(replace(contract_price, ' ', ''), ',', '.'), '[0-9]+(\.[0-9]+)?') THEN try_cast(replace(replace(contract_price, ' ', ''), ',', '.') AS DECIMAL(18,2)) END AS contract_price,
           NULLIF(trim(status), '') AS status, NULLIF(trim(execution_address), '') AS execution_address,
           batch_id AS source_batch_id, NULLIF(trim(source_document_id), '') AS source_document_id
    FROM contracts_raw
    WHERE NULLIF(trim(contract_id), '') IS NOT NULL
      AND (procurement_id IS NULL OR trim(procurement_id) IN (SELECT procurement_id FROM procurements))
      AND (supplier_inn IS NULL OR regexp_replace(supplier_inn, '[^0-9]', '', 'g') IN (SELECT participant_inn FROM participant_keys))
    QUALIFY row_number() OVER (PARTITION BY NULLIF(trim(contract_id), '') ORDER BY batch_id DESC, raw_payload DESC NULLS LAST) = 1
),
links AS (
    SELECT *, least(NULLIF(trim(subject_a_inn), ''), NULLIF(trim(subject_b_inn), '')) AS inn_a,
              greatest(NULLIF(trim(subject_a_inn), ''), NULLIF(trim(subject_b_inn), '')) AS inn_b
    FROM corporate_links
    WHERE NULLIF(trim(subject_a_inn), '') IS NOT NULL AND NULLIF(trim(subject_b_inn), '') IS NOT NULL
)
SELECT c.contract_id, c.customer_inn, c.supplier_inn, count(DISTINCT l.link_id) AS links,
       count(DISTINCT l.source_document_id) AS sources, count(DISTINCT l.source_document_id) >= 2 AS confirmed,
       list_sort(list(DISTINCT l.link_type) FILTER (WHERE l.link_type IS NOT NULL)) AS link_types
FROM contracts c JOIN links l ON l.inn_a = least(c.customer_inn, c.supplier_inn) AND l.inn_b = greatest(c.customer_inn, c.supplier_inn)
WHERE c.customer_inn IS NOT NULL AND c.supplier_inn IS NOT NULL AND c.customer_inn <> c.supplier_inn
GROUP BY 1, 2, 3
