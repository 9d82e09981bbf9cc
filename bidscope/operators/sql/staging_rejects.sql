-- Reference result of staging_rejects for DuckDB over the input tables as views.
SELECT DISTINCT * FROM (
    SELECT batch_id, 'procurements' AS entity_name, procurement_id AS raw_key, 'BAD_KEY' AS error_code,
           'procurement_id is empty' AS error_message, raw_payload
    FROM procurements_raw WHERE NULLIF(trim(procurement_id), '') IS NULL
    UNION ALL
    SELECT batch_id, 'participants', participant_inn, 'BAD_INN', 'participant INN is not 10 or 12 digits', raw_payload
    FROM participants_raw
    WHERE participant_inn IS NULL OR NOT regexp_full_match(regexp_replace(participant_inn, '[^0-9]', '', 'g'), '[0-9]{10}|[0-9]{12}')
)
