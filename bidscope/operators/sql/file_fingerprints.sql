-- Reference result of file_fingerprints for DuckDB over the input tables as views.
SELECT DISTINCT CAST(poll_id AS INTEGER) AS poll_id, path, sha256(content) AS sha256,
       CAST(octet_length(content) AS BIGINT) AS length
FROM export_files
WHERE lower(regexp_extract(path, '\.([^.]*)$', 1)) IN ('csv', 'json', 'xml')
