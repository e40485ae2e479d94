SELECT
    file_id,
    file_name,
    verdict,
    CASE WHEN verdict IN ('ok', 'bad_record') THEN len(lines) - 1 END AS records,
    CASE WHEN verdict IN ('ok', 'bad_record') THEN misfits END AS bad_records,
    octet_length(content) AS size_bytes,
    hex(content) LIKE 'EFBBBF%' AS has_bom,
    copy_of
FROM (@judged_files)
