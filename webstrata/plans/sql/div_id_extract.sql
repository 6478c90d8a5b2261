-- uses: page_rows, attributes
SELECT response_id, (dense_rank() OVER (PARTITION BY response_id ORDER BY number) - 1)::INT AS pos,
       lower(value) AS div_id
FROM page_rows JOIN attributes ON kind = 'page' AND id = response_id WHERE tag = 'div' AND name = 'id'
