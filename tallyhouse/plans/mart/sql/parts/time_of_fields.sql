-- The time whose year, month, day, hour, minute and second are in the list f; null if impossible.
CASE WHEN f[1] > 0 AND f[4] < 24 AND f[5] < 60 AND f[6] < 60
    THEN try(make_date(f[1], f[2], f[3])) + to_seconds(f[4] * 3600 + f[5] * 60 + f[6])
END
