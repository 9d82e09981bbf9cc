-- Reference result of session_overlaps for DuckDB over the input tables as views.
WITH s AS (
    SELECT procurement_id, participant_inn, session_id, min(event_at) AS s0, max(event_at) AS s1
    FROM platform_logs GROUP BY 1, 2, 3
)
SELECT a.procurement_id, a.participant_inn AS inn_a, a.session_id AS session_a, b.participant_inn AS inn_b,
       b.session_id AS session_b, (epoch_us(least(a.s1, b.s1)) - epoch_us(greatest(a.s0, b.s0))) / 1e6 AS overlap_seconds
FROM s a JOIN s b ON a.procurement_id = b.procurement_id AND a.participant_inn < b.participant_inn
                 AND a.s0 <= b.s1 AND b.s0 <= a.s1
