-- Reference result of duplicate_keys for DuckDB over the input tables as views.
SELECT 'procurements' AS entity, NULLIF(trim(procurement_id), '') AS key_value, count(*) AS rows,
       count(DISTINCT batch_id) AS batches,
       count(DISTINCT (procurement_id, ikz, law, procurement_method, customer_inn, customer_name, subject, okpd2,
                       published_at, nmck, region, source_document_id, raw_payload)) AS variants
FROM procurements_raw WHERE NULLIF(trim(procurement_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'contracts', NULLIF(trim(contract_id), ''), count(*), count(DISTINCT batch_id),
       count(DISTINCT (contract_id, procurement_id, customer_inn, supplier_inn, contract_date, contract_price, status,
                       execution_address, source_document_id, raw_payload))
FROM contracts_raw WHERE NULLIF(trim(contract_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'bids', NULLIF(trim(bid_id), ''), count(*), count(DISTINCT batch_id),
       count(DISTINCT (bid_id, procurement_id, participant_inn, submitted_at, price, step_number, stage,
                       source_document_id, raw_payload))
FROM bids_raw WHERE NULLIF(trim(bid_id), '') IS NOT NULL GROUP BY 2 HAVING count(*) >= 2
