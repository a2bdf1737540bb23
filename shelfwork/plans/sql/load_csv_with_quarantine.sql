-- uses: plans/csv_outcomes
SELECT export_name, table_name, outcome, count(*) AS n_lines, min(line_id) AS first_line_id
FROM csv_outcomes
GROUP BY ALL
