SELECT service, pickup_ts, CAST(pickup_ts AS DATE) AS pickup_date, strftime(pickup_ts, '%H:%M:%S') AS pickup_time, borough FROM outcomes WHERE outcome = 'kept' AND layout = 'taxi_2014'
