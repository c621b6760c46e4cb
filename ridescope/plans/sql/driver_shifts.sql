, app_rides AS (
    SELECT r.*, p.Borough AS pickup_borough, p.LocationID AS from_zone, d.LocationID AS to_zone,
           CASE WHEN d.Borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island') THEN d.Borough ELSE 'Unknown' END AS dropoff_borough
    FROM (SELECT *, (CASE WHEN regexp_full_match(pickup_datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END) AS started,
                 (CASE WHEN regexp_full_match(dropoff_datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END) AS ended,
                 CASE WHEN regexp_full_match(pickup_zone, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(pickup_zone) AS INTEGER) END AS pickup_id,
                 CASE WHEN regexp_full_match(dropoff_zone, '\s*[+-]?\d+\s*') THEN TRY_CAST(trim(dropoff_zone) AS INTEGER) END AS dropoff_id
          FROM uber_rides_2015) r
    JOIN taxi_zones p ON p.LocationID = pickup_id AND p.Borough NOT IN ('Unknown', 'EWR')
    LEFT JOIN taxi_zones d ON d.LocationID = dropoff_id
    WHERE (started >= '2014-04-01' AND started < '2014-07-01') OR (started >= '2015-04-01' AND started < '2015-07-01')
)
, timed AS (
    SELECT vehicle_id, ride_id, started, ended, TRY_CAST(CASE WHEN regexp_full_match(driver_pay, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(driver_pay) END AS DOUBLE) AS pay
    FROM app_rides WHERE vehicle_id IS NOT NULL AND ended >= started
), starts AS (
    -- A ride begins a shift if no earlier one lasts until four hours before it.
    SELECT DISTINCT vehicle_id, started AS shift_start FROM timed t
    WHERE NOT EXISTS (FROM timed e WHERE e.vehicle_id = t.vehicle_id AND e.started < t.started AND e.ended >= t.started - INTERVAL 4 HOUR)
), in_shift AS (
    SELECT t.*, (SELECT max(shift_start) FROM starts s WHERE s.vehicle_id = t.vehicle_id AND s.shift_start <= t.started) AS shift_start FROM timed t
), marks AS (
    SELECT vehicle_id, shift_start, started AS moment, 1 AS change FROM in_shift
    UNION ALL SELECT vehicle_id, shift_start, ended, -1 FROM in_shift
), spans AS (
    SELECT vehicle_id, shift_start, date_diff('second', moment, lead(moment) OVER w) AS seconds, sum(change) OVER w AS under_way
    FROM (SELECT vehicle_id, shift_start, moment, sum(change) AS change FROM marks GROUP BY ALL) WINDOW w AS (PARTITION BY vehicle_id, shift_start ORDER BY moment)
), busy AS (
    SELECT vehicle_id, shift_start, coalesce(sum(seconds) FILTER (under_way > 0), 0) / 60 AS busy_minutes FROM spans GROUP BY ALL
), shifts AS (
    SELECT vehicle_id, shift_start, max(ended) AS shift_end, count(*) AS rides, sum(pay) AS pay FROM in_shift GROUP BY ALL
)
SELECT vehicle_id, shift_start, shift_end, rides, busy_minutes, pay,
       CASE WHEN shift_end > shift_start THEN pay / (date_diff('second', shift_start, shift_end) / 3600) END AS pay_per_hour
FROM shifts JOIN busy USING (vehicle_id, shift_start)
