SELECT o.service, o.place_id, p.name, p.borough, count(*) AS rides FROM outcomes o JOIN place_boroughs p ON p.place_id = o.place_id WHERE o.layout <> 'uber_2015' AND o.pre IS NULL GROUP BY o.service, o.place_id, p.name, p.borough
