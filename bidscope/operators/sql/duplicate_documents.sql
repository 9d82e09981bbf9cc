-- Reference result of duplicate_documents for DuckDB over the input tables as views.
SELECT lower(trim(sha256)) AS sha256, count(*) AS documents, count(DISTINCT trim(entity_id)) AS entities,
       list_sort(list(document_id)) AS document_ids,
       list_sort(list(DISTINCT evidence_level) FILTER (WHERE evidence_level IS NOT NULL)) AS levels
FROM evidence_documents WHERE sha256 IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
