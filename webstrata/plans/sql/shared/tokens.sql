-- Each document cut into comments, text-only elements, tags, declarations and text.
-- uses: docs
WITH cut AS (
    SELECT kind, id,
           $$(?:[\s/](?:=\s*"[^"]*"?|=\s*'[^']*'?|=\s*[^\s>]*|[^>])*)?(?:>|\z)$$ AS tag_rest,
           '<NAME' || tag_rest || '.*?(?:</NAME' || tag_rest || '|$)|' AS text_only,
           -- The character 2 is put before each closing script tag. It ends escaped text, unless "<script" took it.
           '<script[\s/>](?:[^-\x02]|-[^-\x02]|--+[^->\x02])*-*\x02' AS double_escaped,
           '<!--(?:-?>|(?:' || double_escaped || '|.)*?(?:-->|\x02|$))' AS escaped,
           replace(replace(text_only, 'NAME', 'script'), '.*?', '((?:' || escaped || '|.)*?)') AS script,
           regexp_extract_all(
               regexp_replace(body, '(?i)</script[\s/>]', chr(2) || '\0', 'g') || chr(1),
               '(?is)<!--(?:-?>|.*?(?:--!?>|$))|'
               || script || replace(text_only, 'NAME', 'style')
               || replace(text_only, 'NAME', 'title') || replace(text_only, 'NAME', 'textarea')
               || replace(text_only, 'NAME', 'xmp') || replace(text_only, 'NAME', 'iframe')
               || replace(text_only, 'NAME', 'noembed') || replace(text_only, 'NAME', 'noframes')
               || '</?[a-z][^\s/>]*' || tag_rest || '|<[!?][^>]*>?|</[^\x01>][^>]*>?|</>|[^<]+|<'
           ) AS pieces
    FROM docs
), numbered AS (
    SELECT *, replace(marked, chr(2), '') AS piece
    FROM (SELECT kind, id, script, generate_subscripts(pieces, 1) AS number, unnest(pieces) AS marked FROM cut)
)
-- The character 1 marks the end of input, so a start tag that ends in it was cut off.
SELECT kind, id, number, rtrim(piece, chr(1)) AS token,
       regexp_extract(piece, $$(?is)^<[a-z][^\s/>]*(?:=\s*"[^"]*"?|=\s*'[^']*'?|=\s*[^\s>]*|[^>])*>?$$) AS start_tag,
       CASE WHEN start_tag LIKE '%>' THEN lower(regexp_extract(piece, '^<([^\s/>]+)', 1)) END AS tag,
       CASE WHEN tag = 'script' THEN translate(regexp_extract(marked, '(?is)' || script, 1), chr(1) || chr(2), '')
       END AS inline_text
FROM numbered
