-- The shape of the trimmed date text t.
CASE
    WHEN coalesce(t, '') = '' THEN 'blank'
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d(:\d\d){1,2}[+-]\d\d(:\d\d)?') THEN 'offset'
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([[:space:]]+\d\d(:\d\d){1,2})?') THEN 'iso'
    WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d(:\d\d){1,2}Z') THEN 'zulu'
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}[[:space:]]+\d\d?(:\d\d){1,2}[[:space:]]?[AP]M') THEN 'us_time'
    WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN 'us_date'
    WHEN regexp_full_match(t, '\d\d\.\d\d\.\d{4}([[:space:]]+\d\d(:\d\d){1,2})?') THEN 'dotted'
    ELSE 'unknown'
END
