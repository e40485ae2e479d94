SELECT nullif(COLUMNS(*), '')
FROM (@quarantine_malformed_rows)
