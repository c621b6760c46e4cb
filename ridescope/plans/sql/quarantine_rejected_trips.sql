SELECT service, layout, pickup_raw, lat_raw, lon_raw, location_id_raw, outcome AS reason FROM outcomes WHERE outcome IN ('bad_timestamp', 'bad_coordinate', 'bad_location_id')
