SELECT service, strftime(pickup_date, '%Y-%m-%d') || ',' || pickup_time || ',' || borough AS line FROM trips
