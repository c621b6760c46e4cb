SELECT CAST(LocationID AS INTEGER) AS location_id, Borough AS borough, Zone AS zone FROM taxi_zones
