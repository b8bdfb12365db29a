WITH cells AS (
    SELECT irc, column_name, cell, count(cell) OVER (PARTITION BY irc, column_name, cell) AS frequency
    FROM form_cells
    WHERE version_no = versions AND starts_with(column_name, 'h40_')
)
SELECT irc, column_name, count(*) AS n_records, count(cell) AS n_filled, count(DISTINCT cell) AS n_values,
       CASE WHEN contains(column_name, 'date') THEN count(cell) - count(${date(cell)}) END AS bad_dates,
       first(cell ORDER BY frequency DESC, cell) AS top_value
FROM cells
GROUP BY irc, column_name
