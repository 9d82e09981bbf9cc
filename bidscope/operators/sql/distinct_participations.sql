-- Reference result of distinct_participations for DuckDB over the input tables as views.
SELECT NULLIF(trim(procurement_id), '') AS procurement_id, regexp_replace(participant_inn, '[^0-9]', '', 'g') AS participant_inn,
       NULLIF(trim(role), '') AS role, CASE WHEN regexp_full_match(replace(replace(final_price, ' ', ''), ',', '.'), '[0-9]+(\.[0-9]+)?') THEN try_cast(replace(replace(final_price, ' ', ''), ',', '.') AS DECIMAL(18,2)) END AS final_price, count(*) AS copies, min(batch_id) AS first_batch_id
FROM participants_raw
WHERE regexp_full_match(regexp_replace(participant_inn, '[^0-9]', '', 'g'), '[0-9]{10}|[0-9]{12}') AND NULLIF(trim(procurement_id), '') IS NOT NULL
GROUP BY 1, 2, 3, 4
