SELECT a.service, a.pickup_date, a.rides, CAST(count(*) AS INTEGER) AS n_days, sum(b.rides) / count(*) AS avg_7d FROM daily a JOIN daily b ON b.service = a.service AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date GROUP BY a.service, a.pickup_date, a.rides
