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
, moves AS (
    SELECT r.from_zone, (SELECT arg_min(n.from_zone, (n.started, n.ride_id)) FROM app_rides n
                         WHERE n.vehicle_id = r.vehicle_id AND n.started > r.started) AS to_zone
    FROM app_rides r
)
SELECT CAST(from_zone AS INTEGER) AS from_zone, CAST(to_zone AS INTEGER) AS to_zone, CAST(sum(ride) AS BIGINT) AS rides, CAST(sum(1 - ride) AS BIGINT) AS next_pickups
FROM (SELECT from_zone, to_zone, 1 AS ride FROM app_rides UNION ALL SELECT from_zone, to_zone, 0 FROM moves)
GROUP BY ALL
