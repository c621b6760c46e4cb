SELECT layout, reason, CAST(try_strptime(year_text || '-' || month_text, '%Y-%m') AS DATE) AS month, count(*) AS n_rows
FROM (
    SELECT layout, outcome AS reason,
        CASE WHEN regexp_matches(pickup_raw, '^ *\d{4}-\d{1,2}-') THEN regexp_extract(pickup_raw, '^ *(\d{4})-', 1)
             WHEN regexp_matches(pickup_raw, '^ *\d{1,2}/\d{1,2}/\d{4}(\D|$)') THEN regexp_extract(pickup_raw, '^ *\d{1,2}/\d{1,2}/(\d{4})', 1)
        END AS year_text,
        CASE WHEN regexp_matches(pickup_raw, '^ *\d{4}-\d{1,2}-') THEN regexp_extract(pickup_raw, '^ *\d{4}-(\d{1,2})-', 1)
             WHEN regexp_matches(pickup_raw, '^ *\d{1,2}/\d{1,2}/\d{4}(\D|$)') THEN regexp_extract(pickup_raw, '^ *(\d{1,2})/', 1)
        END AS month_text
    FROM outcomes WHERE outcome IN ('bad_timestamp', 'bad_coordinate', 'bad_location_id'))
GROUP BY ALL
