SELECT service, layout, pickup_raw, lat_raw, lon_raw, location_id_raw FROM raw_trips WHERE layout = 'taxi_2014'
