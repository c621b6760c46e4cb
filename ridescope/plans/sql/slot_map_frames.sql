, per AS (SELECT service, lpad(CAST((hour(pickup_ts) // 4) * 4 AS VARCHAR), 2, '0') || ':00:00' AS slot_start, borough, count(*) AS rides FROM trips GROUP BY ALL), axis AS (SELECT s.service, t.slot_start FROM (SELECT DISTINCT service FROM trips) s, unnest(['00:00:00', '04:00:00', '08:00:00', '12:00:00', '16:00:00', '20:00:00']) AS t(slot_start)), matrix AS (SELECT a.service, a.slot_start, COALESCE(sum(rides) FILTER (WHERE borough = 'Staten Island'), 0) AS staten_island, COALESCE(sum(rides) FILTER (WHERE borough = 'Queens'), 0) AS queens, COALESCE(sum(rides) FILTER (WHERE borough = 'Brooklyn'), 0) AS brooklyn, COALESCE(sum(rides) FILTER (WHERE borough = 'Manhattan'), 0) AS manhattan, COALESCE(sum(rides) FILTER (WHERE borough = 'Bronx'), 0) AS bronx FROM axis a LEFT JOIN per p ON p.service = a.service AND p.slot_start = a.slot_start GROUP BY a.service, a.slot_start), long AS (SELECT service, slot_start, 'Staten Island' AS borough, staten_island AS rides FROM matrix UNION ALL SELECT service, slot_start, 'Queens', queens FROM matrix UNION ALL SELECT service, slot_start, 'Brooklyn', brooklyn FROM matrix UNION ALL SELECT service, slot_start, 'Manhattan', manhattan FROM matrix UNION ALL SELECT service, slot_start, 'Bronx', bronx FROM matrix), frames AS (SELECT service, TIMESTAMP '2014-01-01 00:00:00' + to_hours(CAST(substr(slot_start, 1, 2) AS INTEGER)) AS period, CAST(epoch(TIMESTAMP '2014-01-01 00:00:00' + to_hours(CAST(substr(slot_start, 1, 2) AS INTEGER))) AS BIGINT) AS period_epoch, borough, CAST(CASE borough WHEN 'Staten Island' THEN 0 WHEN 'Queens' THEN 1 WHEN 'Brooklyn' THEN 2 WHEN 'Manhattan' THEN 3 WHEN 'Bronx' THEN 4 END AS INTEGER) AS borough_code, CAST(rides AS BIGINT) AS rides, CAST(min(rides) OVER (PARTITION BY service) AS BIGINT) AS scale_min, CAST(max(rides) OVER (PARTITION BY service) AS BIGINT) AS scale_max FROM long) SELECT * FROM frames
