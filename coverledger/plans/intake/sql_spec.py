"""DuckDB reference SQL for the manifest. Other intake jobs decode files, which SQL cannot do."""

INBOX_MANIFEST = r"""
    WITH named AS (
        SELECT *, regexp_extract(file_path, '[^/]*$') AS name,
            regexp_extract(name, '(?s)^(.+)\.([^.]*)$', ['stem', 'extension']) AS parts
        FROM inbox_files
    )
    SELECT file_id, if(parts.stem = '', name, parts.stem) AS stem, parts.extension AS extension,
        CASE WHEN lower(extension) IN ('xlsx', 'xls') THEN 'workbook'
            WHEN extension = 'csv' THEN 'csv' ELSE 'rejected' END AS file_kind,
        CASE file_kind WHEN 'workbook' THEN 'cleaned_' || stem || '.csv'
            WHEN 'csv' THEN stem || '_cleaned.csv' END AS output_name,
        octet_length(file_bytes) AS size_bytes,
        min(file_id) OVER (PARTITION BY file_bytes) AS first_copy_id
    FROM named"""
