SELECT layout, outcome, count(*) AS n_rows FROM outcomes GROUP BY layout, outcome
