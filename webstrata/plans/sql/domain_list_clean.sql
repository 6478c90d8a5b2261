SELECT host,
       CASE WHEN host = '' THEN 'missing'
            WHEN length(host) > 253 THEN 'too_long'
            WHEN contains(host, '.') AND list_bool_and([
                regexp_full_match(label, '[\p{L}0-9]([\p{L}0-9-]{0,61}[\p{L}0-9])?') FOR label IN string_split(host,
                    '.')
            ]) THEN 'ok'
            ELSE 'malformed' END AS verdict,
       count(*) AS n_rows, count(DISTINCT list_name) AS n_lists, min(added_at) AS first_added_at
FROM (SELECT *, lower(trim(coalesce(root_domain, ''), ' ')) AS host FROM domains)
GROUP BY host
