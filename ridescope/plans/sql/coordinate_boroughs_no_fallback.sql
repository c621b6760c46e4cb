SELECT service, borough_by_name AS borough, count(*) AS rides FROM outcomes WHERE layout <> 'uber_2015' AND pre IS NULL AND borough_by_name <> 'Unknown' GROUP BY ALL
