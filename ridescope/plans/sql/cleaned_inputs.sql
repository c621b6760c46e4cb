-- Shared prefix: the raw feeds, places, zones and weather cleaned by brute force.
-- Every pickup is compared with every place; the nearest is ranked by (d2, place_id).
WITH
raw_trips AS (
    SELECT 'taxi' AS service, 'taxi_2014' AS layout, pickup_datetime AS pickup_raw,
           pickup_latitude AS lat_raw, pickup_longitude AS lon_raw, CAST(NULL AS VARCHAR) AS location_id_raw,
           dropoff_latitude AS dropoff_lat_raw, dropoff_longitude AS dropoff_lon_raw, trip_distance AS distance_raw, total_amount AS amount_raw
    FROM taxi_feed_2014
    UNION ALL
    SELECT 'taxi', 'taxi_2015', tpep_pickup_datetime, pickup_latitude, pickup_longitude, NULL,
           dropoff_latitude, dropoff_longitude, trip_distance, total_amount
    FROM taxi_feed_2015
    UNION ALL
    SELECT 'uber', 'uber_2014', Date_Time, Lat, Lon, NULL, NULL, NULL, NULL, NULL FROM uber_feed_2014
    UNION ALL
    SELECT 'uber', 'uber_2015', Pickup_date, NULL, NULL, locationID, NULL, NULL, NULL, NULL FROM uber_feed_2015
),
numbered AS (
    SELECT row_number() OVER () AS rid, * FROM raw_trips
),
parsed AS (
    SELECT *,
        CASE WHEN layout = 'uber_2014' THEN
                CASE WHEN regexp_full_match(pickup_raw, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}')
                     THEN try_strptime(pickup_raw, '%m/%d/%Y %H:%M:%S') END
             ELSE
                CASE WHEN regexp_full_match(pickup_raw, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                     THEN try_strptime(pickup_raw, '%Y-%m-%d %H:%M:%S') END
        END AS pickup_ts,
        CASE WHEN regexp_full_match(lat_raw, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
               OR regexp_full_match(lower(lat_raw), '\s*[+-]?nan\s*')
             THEN TRY_CAST(trim(lat_raw) AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(lon_raw, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
               OR regexp_full_match(lower(lon_raw), '\s*[+-]?nan\s*')
             THEN TRY_CAST(trim(lon_raw) AS DOUBLE) END AS lon,
        CASE WHEN regexp_full_match(location_id_raw, '\s*[+-]?\d+\s*')
             THEN TRY_CAST(trim(location_id_raw) AS INTEGER) END AS location_id
    FROM numbered
),
checked AS (
    SELECT *,
        CASE WHEN pickup_ts IS NULL THEN 'bad_timestamp'
             WHEN NOT ((pickup_ts >= TIMESTAMP '2014-04-01 00:00:00' AND pickup_ts < TIMESTAMP '2014-07-01 00:00:00')
                    OR (pickup_ts >= TIMESTAMP '2015-04-01 00:00:00' AND pickup_ts < TIMESTAMP '2015-07-01 00:00:00'))
                  THEN 'outside_window'
             WHEN layout = 'uber_2015' THEN NULL
             WHEN lon IS NULL THEN 'bad_coordinate'
             WHEN NOT (lon < -60 AND NOT isnan(lon)) THEN 'out_of_bounds'
             WHEN lat IS NULL THEN 'bad_coordinate'
             WHEN NOT (lat > 30 AND NOT isnan(lat)) THEN 'out_of_bounds'
        END AS pre
    FROM parsed
),
place_boroughs AS (
    SELECT place_id, name, admin2, lat AS plat, lon AS plon,
        COALESCE(
            CASE name WHEN 'Manhattan' THEN 'Manhattan' WHEN 'Brooklyn' THEN 'Brooklyn'
                      WHEN 'Staten Island' THEN 'Staten Island' WHEN 'The Bronx' THEN 'Bronx'
                      WHEN 'Queens County' THEN 'Queens' END,
            CASE admin2 WHEN 'Manhattan' THEN 'Manhattan' WHEN 'Brooklyn' THEN 'Brooklyn'
                        WHEN 'Staten Island' THEN 'Staten Island' WHEN 'The Bronx' THEN 'Bronx'
                        WHEN 'Queens County' THEN 'Queens' END,
            'Unknown') AS borough,
        COALESCE(
            CASE name WHEN 'Manhattan' THEN 'Manhattan' WHEN 'Brooklyn' THEN 'Brooklyn'
                      WHEN 'Staten Island' THEN 'Staten Island' WHEN 'The Bronx' THEN 'Bronx'
                      WHEN 'Queens County' THEN 'Queens' END,
            'Unknown') AS borough_by_name
    FROM geo_places
),
candidates AS (
    SELECT c.rid, p.place_id, p.borough, p.borough_by_name,
           (c.lat - p.plat) * (c.lat - p.plat) + (c.lon - p.plon) * (c.lon - p.plon) AS d2
    FROM checked c, place_boroughs p
    WHERE c.pre IS NULL AND c.layout <> 'uber_2015'
),
nearest AS (
    SELECT rid, place_id, borough, borough_by_name, d2
    FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY d2, place_id) AS rn FROM candidates)
    WHERE rn = 1
),
classified AS (
    SELECT c.*, n.place_id, n.d2 AS dist2, n.borough_by_name,
        CASE WHEN c.layout = 'uber_2015'
             THEN CASE WHEN c.location_id = 0 THEN 'Unknown' ELSE z.Borough END
             ELSE n.borough END AS borough
    FROM checked c
    LEFT JOIN nearest n ON n.rid = c.rid
    LEFT JOIN taxi_zones z ON c.layout = 'uber_2015' AND c.pre IS NULL AND c.location_id <> 0
                           AND z.LocationID = c.location_id
),
outcomes AS (
    SELECT *,
        CASE WHEN pre IS NOT NULL THEN pre
             WHEN borough IS NULL THEN 'bad_location_id'
             WHEN borough IN ('Unknown', 'EWR') THEN 'unknown_borough'
             ELSE 'kept' END AS outcome
    FROM classified
),
trips AS (
    SELECT service, pickup_ts, CAST(pickup_ts AS DATE) AS pickup_date,
           strftime(pickup_ts, '%H:%M:%S') AS pickup_time, borough
    FROM outcomes WHERE outcome = 'kept'
),
weighted AS (
    SELECT *, CASE WHEN service = 'uber' THEN 2 ELSE 1 END AS weight FROM trips
),
daily AS (
    SELECT service, pickup_date, CAST(sum(weight) AS BIGINT) AS rides FROM weighted GROUP BY service, pickup_date
),
weather_fields AS (
    SELECT obs_date AS date_raw, mean_temp_f AS mean_temp_raw, events, city,
        COALESCE(
            CASE WHEN regexp_full_match(obs_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(obs_date, '%Y-%m-%d') AS DATE) END,
            CASE WHEN regexp_full_match(obs_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(obs_date, '%Y/%m/%d') AS DATE) END,
            CASE WHEN regexp_full_match(obs_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(obs_date, '%m/%d/%Y') AS DATE) END
        ) AS weather_date
    FROM weather_raw
),
weather_checked AS (
    SELECT *,
        CASE WHEN city IS NULL OR NOT contains(city, 'New York City') THEN 'other_city'
             WHEN weather_date IS NULL THEN 'bad_date'
             WHEN NOT (year(weather_date) IN (2014, 2015) AND month(weather_date) BETWEEN 4 AND 7) THEN 'out_of_season'
             ELSE 'kept' END AS outcome,
        CASE WHEN contains(events, 'Snow') THEN 'Snow' WHEN contains(events, 'Rain') THEN 'Rain' ELSE 'normal' END AS condition
    FROM weather_fields
),
weather AS (
    SELECT weather_date, TRY_CAST(trim(mean_temp_raw) AS DOUBLE) AS mean_temp, condition
    FROM weather_checked WHERE outcome = 'kept'
),
daily_weather AS (
    SELECT d.service, d.pickup_date, d.rides, w.condition, w.mean_temp
    FROM daily d JOIN weather w ON w.weather_date = d.pickup_date
)
