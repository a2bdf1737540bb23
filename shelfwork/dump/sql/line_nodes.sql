-- uses: dump/record_lines
-- The nodes of every path line. category_id is null for a node without an id.
SELECT file_name, record_no, line_no, pos::INTEGER AS pos, pos = len(nodes) AS is_last,
       nullif(regexp_extract(nodes[pos], '(?s)^(.*)\[([^\[\]]+)\]$', 1), '') AS title,
       nullif(regexp_extract(nodes[pos], '(?s)^(.*)\[([^\[\]]+)\]$', 2), '') AS category_id
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(nodes), 1))) AS pos
    FROM (
        SELECT file_name, record_no, line_no, regexp_extract_all(text, '[^|]+') AS nodes
        FROM record_lines
        WHERE starts_with(text, '|')
    )
)
