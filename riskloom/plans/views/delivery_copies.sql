-- The copy of each delivery that is read, without byte-order mark and carriage returns.
SELECT delivery_id,
    CASE WHEN remote_text IS NOT NULL THEN remote_path
        WHEN local_text IS NOT NULL THEN local_path END AS source_file,
    remote_text IS NULL AND local_text IS NOT NULL AS used_fallback,
    replace(ltrim(coalesce(remote_text, local_text), chr(65279)), chr(13), '') AS text
FROM csv_deliveries
