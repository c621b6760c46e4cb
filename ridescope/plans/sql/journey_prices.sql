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
, dropped AS (
    SELECT rid, borough, distance_raw, amount_raw, TRY_CAST(CASE WHEN regexp_full_match(dropoff_lat_raw, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(dropoff_lat_raw) END AS DOUBLE) AS dlat, TRY_CAST(CASE WHEN regexp_full_match(dropoff_lon_raw, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(dropoff_lon_raw) END AS DOUBLE) AS dlon
    FROM outcomes WHERE outcome = 'kept' AND layout = 'taxi_2015'
), ends AS (
    SELECT rid, arg_min(p.borough, ((dlat - plat) * (dlat - plat) + (dlon - plon) * (dlon - plon), p.place_id)) AS dropoff_borough
    FROM dropped, place_boroughs p WHERE dlat > 30 AND dlon < -60 GROUP BY rid
), journeys AS (
    SELECT 'taxi' AS service, borough AS pickup_borough, coalesce(dropoff_borough, 'Unknown') AS dropoff_borough,
           TRY_CAST(CASE WHEN regexp_full_match(distance_raw, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(distance_raw) END AS DOUBLE) AS distance, TRY_CAST(CASE WHEN regexp_full_match(amount_raw, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(amount_raw) END AS DOUBLE) AS amount
    FROM dropped LEFT JOIN ends USING (rid)
    UNION ALL
    SELECT 'app', pickup_borough, dropoff_borough, TRY_CAST(CASE WHEN regexp_full_match(trip_miles, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(trip_miles) END AS DOUBLE), TRY_CAST(CASE WHEN regexp_full_match(total_amount, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(total_amount) END AS DOUBLE) FROM app_rides
), priced AS (
    SELECT pickup_borough, dropoff_borough, CAST(floor(distance) AS BIGINT) AS miles,
           count(*) FILTER (service = 'taxi') AS taxi_rides, count(*) FILTER (service = 'app') AS app_rides,
           median(amount) FILTER (service = 'taxi') AS taxi_price, median(amount) FILTER (service = 'app') AS app_price
    FROM journeys WHERE distance >= 0 AND amount >= 0 GROUP BY ALL
)
SELECT *, CASE WHEN taxi_price <> 0 THEN app_price / taxi_price - 1 END AS app_extra FROM priced
