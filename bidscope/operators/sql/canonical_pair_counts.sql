-- Reference result of canonical_pair_counts for DuckDB over the input tables as views.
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
links AS (
    SELECT *, least(NULLIF(trim(subject_a_inn), ''), NULLIF(trim(subject_b_inn), '')) AS inn_a,
              greatest(NULLIF(trim(subject_a_inn), ''), NULLIF(trim(subject_b_inn), '')) AS inn_b
    FROM corporate_links
    WHERE NULLIF(trim(subject_a_inn), '') IS NOT NULL AND NULLIF(trim(subject_b_inn), '') IS NOT NULL
),
per_pair AS (SELECT inn_a, inn_b, count(DISTINCT link_id) AS links,
                    list_sort(list(DISTINCT link_type) FILTER (WHERE link_type IS NOT NULL)) AS link_types
             FROM links GROUP BY 1, 2),
shared AS (SELECT l.inn_a, l.inn_b, count(DISTINCT a.procurement_id) AS n
           FROM per_pair l JOIN participations a ON a.participant_inn = l.inn_a
           JOIN participations b ON b.participant_inn = l.inn_b AND b.procurement_id = a.procurement_id
           WHERE l.inn_a <> l.inn_b GROUP BY 1, 2)
SELECT p.inn_a || '__' || p.inn_b AS pair_key, p.inn_a, p.inn_b, p.links, p.link_types, coalesce(s.n, 0) AS shared_procedures
FROM per_pair p LEFT JOIN shared s USING (inn_a, inn_b)
