-- Reference result of registry_enrichment for DuckDB over the input tables as views.
WITH keys AS (
    SELECT DISTINCT regexp_replace(participant_inn, '[^0-9]', '', 'g') AS inn FROM participants_raw
    WHERE regexp_full_match(regexp_replace(participant_inn, '[^0-9]', '', 'g'), '[0-9]{10}|[0-9]{12}')
),
e AS (SELECT DISTINCT ON (extract_id) *, trim(inn) AS tinn FROM registry_extracts),
agg AS (SELECT tinn, count(DISTINCT extract_id) AS n, bool_or(coalesce(status = 'недобросовестный поставщик', false)) AS deb
        FROM e GROUP BY 1),
latest AS (SELECT tinn, extract_date, status, director_name, revenue FROM e
           QUALIFY row_number() OVER (PARTITION BY tinn ORDER BY extract_date DESC, extract_id DESC) = 1)
SELECT k.inn AS participant_inn, coalesce(a.n, 0) AS extracts, l.extract_date AS latest_date, l.status, l.director_name,
       l.revenue, coalesce(a.deb, false) AS debarred
FROM keys k LEFT JOIN agg a ON a.tinn = k.inn LEFT JOIN latest l ON l.tinn = k.inn
