, spots AS (
    SELECT rid, borough, pickup_ts, lat, lon, TRY_CAST(CASE WHEN regexp_full_match(dropoff_lat_raw, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(dropoff_lat_raw) END AS DOUBLE) AS dlat, TRY_CAST(CASE WHEN regexp_full_match(dropoff_lon_raw, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN trim(dropoff_lon_raw) END AS DOUBLE) AS dlon,
           CAST(epoch(pickup_ts) AS BIGINT) // 600 AS span
    FROM outcomes WHERE outcome = 'kept' AND service = 'taxi'
), paired AS (
    SELECT DISTINCT a.rid FROM (SELECT *, unnest([span - 1, span, span + 1]) AS near_span FROM spots) a JOIN spots b ON b.span = a.near_span
    WHERE abs(epoch(a.pickup_ts) - epoch(b.pickup_ts)) <= 600
      AND (a.lat - b.lat) ** 2 + (a.lon - b.lon) ** 2 <= 0.0001 AND (a.dlat - b.dlat) ** 2 + (a.dlon - b.dlon) ** 2 <= 0.0001
      AND (a.pickup_ts, a.lat, a.lon, a.dlat, a.dlon) <> (b.pickup_ts, b.lat, b.lon, b.dlat, b.dlon)
)
SELECT CAST(pickup_ts AS DATE) AS pickup_date, borough, count(*) AS rides, count(paired.rid) AS shareable, count(paired.rid) / count(*) AS share
FROM spots LEFT JOIN paired USING (rid) GROUP BY ALL
