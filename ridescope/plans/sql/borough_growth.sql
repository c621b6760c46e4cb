SELECT service, borough, rides_2014, rides_2015, CASE WHEN rides_2014 = 0 THEN NULL ELSE rides_2015 / rides_2014 - 1 END AS growth FROM (SELECT service, borough, count(*) FILTER (WHERE year(pickup_date) = 2014) AS rides_2014, count(*) FILTER (WHERE year(pickup_date) = 2015) AS rides_2015 FROM trips GROUP BY ALL)
