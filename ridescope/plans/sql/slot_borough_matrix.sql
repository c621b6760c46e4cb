, per AS (SELECT service, lpad(CAST((hour(pickup_ts) // 4) * 4 AS VARCHAR), 2, '0') || ':00:00' AS slot_start, borough, count(*) AS rides FROM trips GROUP BY ALL), axis AS (SELECT s.service, t.slot_start FROM (SELECT DISTINCT service FROM trips) s, unnest(['00:00:00', '04:00:00', '08:00:00', '12:00:00', '16:00:00', '20:00:00']) AS t(slot_start)), matrix AS (SELECT a.service, a.slot_start, COALESCE(sum(rides) FILTER (WHERE borough = 'Staten Island'), 0) AS staten_island, COALESCE(sum(rides) FILTER (WHERE borough = 'Queens'), 0) AS queens, COALESCE(sum(rides) FILTER (WHERE borough = 'Brooklyn'), 0) AS brooklyn, COALESCE(sum(rides) FILTER (WHERE borough = 'Manhattan'), 0) AS manhattan, COALESCE(sum(rides) FILTER (WHERE borough = 'Bronx'), 0) AS bronx FROM axis a LEFT JOIN per p ON p.service = a.service AND p.slot_start = a.slot_start GROUP BY a.service, a.slot_start) SELECT service, slot_start, CAST(staten_island AS BIGINT) AS staten_island, CAST(queens AS BIGINT) AS queens, CAST(brooklyn AS BIGINT) AS brooklyn, CAST(manhattan AS BIGINT) AS manhattan, CAST(bronx AS BIGINT) AS bronx FROM matrix
