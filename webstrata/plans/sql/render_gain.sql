-- uses: latest_renders, catalog_hits
SELECT technology, count(*) FILTER (static AND rendered) AS n_both, count(*) FILTER (NOT rendered) AS n_static_only,
       count(*) FILTER (NOT static) AS n_rendered_only, n_rendered_only / count(*) AS missed_share
FROM (
    SELECT technology, bool_or(kind = 'page') AS static, bool_or(kind = 'render') AS rendered
    FROM (SELECT response_id, unnest(['page', 'render']) AS kind, unnest([response_id, render_id]) AS id
        FROM latest_renders)
    JOIN catalog_hits USING (kind, id) GROUP BY response_id, technology
)
GROUP BY technology
