-- Reference result of merge_participants for DuckDB over the input tables as views.
WITH rows AS (
    SELECT regexp_replace(participant_inn, '[^0-9]', '', 'g') AS participant_inn, batch_id,
           NULLIF(trim(participant_name), '') AS name, NULLIF(regexp_replace(ogrn, '[^0-9]', '', 'g'), '') AS ogrn,
           NULLIF(trim(legal_address), '') AS address, NULLIF(trim(source_document_id), '') AS sdoc
    FROM participants_raw
    WHERE regexp_full_match(regexp_replace(participant_inn, '[^0-9]', '', 'g'), '[0-9]{10}|[0-9]{12}')
)
SELECT participant_inn,
       arg_max(name, (batch_id, name)) FILTER (WHERE name IS NOT NULL) AS participant_name,
       arg_max(ogrn, (batch_id, ogrn)) FILTER (WHERE ogrn IS NOT NULL) AS ogrn,
       arg_max(address, (batch_id, address)) FILTER (WHERE address IS NOT NULL) AS legal_address,
       CAST(NULL AS DATE) AS valid_from, CAST(NULL AS DATE) AS valid_to,
       max(batch_id) AS source_batch_id,
       max(sdoc) FILTER (WHERE batch_id = (SELECT max(batch_id) FROM rows r2 WHERE r2.participant_inn = rows.participant_inn)) AS source_document_id
FROM rows
GROUP BY participant_inn
