-- uses: render_triage, unique_pages, good_renders, doc_profiles
SELECT page.response_id, render_id, reason, rendered_at, array_to_string(names, ',') AS technologies
FROM unique_pages AS page JOIN render_triage USING (response_id)
LEFT JOIN good_renders AS render
  ON render.response_id = page.response_id AND rendered_at BETWEEN fetched_at AND fetched_at + INTERVAL 24 HOUR
LEFT JOIN doc_profiles ON kind = 'render' AND id = render_id
