-- Reference result of technical_matches for DuckDB over the input tables as views.
WITH logs AS (SELECT DISTINCT ON (log_id) * FROM platform_logs),
m AS (
    SELECT procurement_id, participant_inn, 'ip' AS marker, ip_address AS value FROM logs WHERE ip_address IS NOT NULL
    UNION ALL
    SELECT procurement_id, participant_inn, 'subnet', regexp_extract(ip_address, '^([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})\.[0-9]{1,3}$', 1) || '.0/24'
    FROM logs WHERE regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
    UNION ALL
    SELECT procurement_id, participant_inn, 'device', device_id FROM logs WHERE device_id IS NOT NULL
    UNION ALL
    SELECT procurement_id, participant_inn, 'certificate', cert_serial FROM logs WHERE cert_serial IS NOT NULL
),
held AS (SELECT procurement_id, marker, value, participant_inn, count(*) AS n FROM m GROUP BY ALL)
SELECT a.procurement_id, a.participant_inn AS inn_a, b.participant_inn AS inn_b, a.marker, a.value, a.n + b.n AS events
FROM held a JOIN held b ON a.procurement_id = b.procurement_id AND a.marker = b.marker AND a.value = b.value
 AND a.participant_inn < b.participant_inn
