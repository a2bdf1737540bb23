-- uses: dump/record_lines
-- The first value of each label in every record.
SELECT *,
       try_cast(regexp_extract(rank_text, '^-?[0-9]+$') AS INTEGER) AS sales_rank,
       try_cast(regexp_extract(similar_tokens[1], '^[0-9]+$') AS INTEGER) AS n_similar,
       CASE WHEN n_similar < len(similar_tokens) THEN similar_tokens[2:n_similar::BIGINT + 1] END AS listed
FROM (
    SELECT file_name, record_no,
           min(content) FILTER (label = 'Id') AS id_text,
           nullif(arg_min(content, line_no) FILTER (label = 'ASIN'), '') AS asin,
           nullif(min(content) FILTER (label = 'title'), '') AS title,
           nullif(min(content) FILTER (label = 'group'), '') AS product_group,
           min(content) FILTER (label = 'salesrank') AS rank_text,
           min(tokens) FILTER (label = 'similar') AS similar_tokens,
           bool_or(label = 'reviews') AS has_summary,
           bool_or(text = 'discontinued product') AS discontinued,
           count(nullif(label, '')) > count(DISTINCT nullif(label, '')) AS merged
    FROM record_lines
    GROUP BY file_name, record_no
)
