-- uses: stacks
SELECT site, technologies, fetched_at, array_to_string(list_sort(list_distinct(list(list_name))), ',') AS list_names
FROM stacks JOIN domains ON site = lower(root_domain)
WHERE list_has_all(names, ['WordPress', 'jQuery']) AND list_has_any(names, ['Apache', 'Nginx'])
  AND NOT list_has_any(names, ['Cloudflare', 'Yoast SEO'])
GROUP BY site, technologies, fetched_at
