, per AS (SELECT service, CAST(date_trunc('month', pickup_date) AS DATE) AS month, count(*) FILTER (WHERE borough = 'Staten Island') AS staten_island, count(*) FILTER (WHERE borough = 'Queens') AS queens, count(*) FILTER (WHERE borough = 'Brooklyn') AS brooklyn, count(*) FILTER (WHERE borough = 'Manhattan') AS manhattan, count(*) FILTER (WHERE borough = 'Bronx') AS bronx FROM trips GROUP BY ALL), axis AS (SELECT s.service, CAST(m AS DATE) AS month FROM (SELECT DISTINCT service FROM trips) s, unnest([DATE '2014-04-01', DATE '2014-05-01', DATE '2014-06-01']) AS t(m)), matrix AS (SELECT COALESCE(per.service, axis.service) AS service, COALESCE(per.month, axis.month) AS month, COALESCE(staten_island, 0) AS staten_island, COALESCE(queens, 0) AS queens, COALESCE(brooklyn, 0) AS brooklyn, COALESCE(manhattan, 0) AS manhattan, COALESCE(bronx, 0) AS bronx FROM per FULL JOIN axis ON axis.service = per.service AND axis.month = per.month), long AS (SELECT service, month, 'Staten Island' AS borough, staten_island AS rides FROM matrix UNION ALL SELECT service, month, 'Queens', queens FROM matrix UNION ALL SELECT service, month, 'Brooklyn', brooklyn FROM matrix UNION ALL SELECT service, month, 'Manhattan', manhattan FROM matrix UNION ALL SELECT service, month, 'Bronx', bronx FROM matrix) SELECT * FROM long
