-- uses: good_renders
SELECT * FROM good_renders
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY rendered_at DESC, render_id DESC) = 1
