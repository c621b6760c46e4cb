SELECT CAST(o.location_id AS INTEGER) AS location_id, z.Borough AS borough, z.Zone AS zone, count(*) AS rides FROM outcomes o JOIN taxi_zones z ON z.LocationID = o.location_id WHERE o.layout = 'uber_2015' AND o.outcome = 'kept' GROUP BY ALL
