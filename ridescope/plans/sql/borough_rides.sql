SELECT service, borough, count(*) AS rides FROM trips GROUP BY ALL
