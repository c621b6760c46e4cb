SELECT 'taxi' AS service, ts AS pickup_ts, CAST(ts AS DATE) AS pickup_date, strftime(ts, '%H:%M:%S') AS pickup_time, borough
FROM (
    SELECT try_strptime(day_text || ' ' || time_text, '%Y-%m-%d %H:%M:%S') AS ts, borough
    FROM (SELECT regexp_replace(f[1], '^\s+|\s+$', '', 'g') AS day_text, regexp_replace(f[2], '^\s+|\s+$', '', 'g') AS time_text,
                 regexp_replace(f[3], '^\s+|\s+$', '', 'g') AS borough
          FROM (SELECT string_split(line, ',') AS f FROM legacy_taxi_trips) WHERE len(f) = 3)
    WHERE regexp_full_match(day_text, '\d{4}-\d{1,2}-\d{1,2}') AND regexp_full_match(time_text, '\d{1,2}:\d{1,2}:\d{1,2}')
      AND borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island'))
WHERE ts IS NOT NULL
