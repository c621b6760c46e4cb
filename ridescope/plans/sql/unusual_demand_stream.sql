, grid AS (
    SELECT service, CAST(day AS DATE) AS pickup_date, CAST(slot AS INTEGER) AS slot, borough
    FROM (SELECT unnest(['taxi', 'uber']) AS service), (SELECT unnest(range(6)) AS slot),
         (SELECT unnest(['Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island']) AS borough),
         (SELECT unnest(range(DATE '2014-04-01', DATE '2014-07-01', INTERVAL 1 DAY) || range(DATE '2015-04-01', DATE '2015-07-01', INTERVAL 1 DAY)) AS day)
), counted AS (
    SELECT g.*, coalesce(n, 0) AS rides
    FROM grid g LEFT JOIN (SELECT service, pickup_date, hour(pickup_ts) // 4 AS slot, borough, count(*) AS n FROM trips GROUP BY ALL) USING (service, pickup_date, slot, borough)
), compared AS (
    SELECT c.service, c.pickup_date, c.slot, c.borough, c.rides, avg(b.rides) AS usual, var_pop(b.rides) AS v
    FROM counted c JOIN counted b ON b.service = c.service AND b.slot = c.slot AND b.borough = c.borough
                                 AND c.pickup_date - b.pickup_date IN (7, 14, 21, 28)
    GROUP BY ALL HAVING count(*) = 4
)
SELECT service, pickup_date, slot, borough, rides, usual, CASE WHEN rides > usual THEN 'high' ELSE 'low' END AS direction
FROM compared WHERE (rides - usual) ** 2 > 9 * greatest(v, usual, 1)
