-- The first of each attribute of each tag, with numeric and the most common named entities decoded.
-- uses: tokens
WITH listed AS (
    SELECT kind, id, number, tag,
           regexp_extract_all(start_tag[length(tag) + 2:], $$[^\s/>][^\s/>=]*(?:\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]*))?$$)
               AS pairs
    FROM tokens WHERE tag IN ('a', 'form', 'div', 'meta', 'script')
), written AS (
    SELECT * EXCLUDE (pairs), generate_subscripts(pairs, 1) AS place, unnest(pairs) AS pair FROM listed
), split AS (
    SELECT *, lower(regexp_extract(pair, '^.[^\s=]*')) AS name,
           regexp_extract(pair, '(?s)^.[^\s=]*\s*=\s*(.*)', 1) AS quoted
    FROM written
)
SELECT kind, id, number, tag, name, array_to_string([
    CASE WHEN piece ILIKE '&#x%;' THEN chr(('0x' || piece[4:-2])::INT)
         WHEN piece LIKE '&#%;' THEN chr(piece[3:-2]::INT)
         ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&eacute;': 'é'}[piece], piece) END
    FOR piece IN regexp_extract_all(if(quoted[1] IN ('"', ''''), quoted[2:-2], quoted), '&#?\w+;|&|[^&]+')
], '') AS value
FROM split QUALIFY place = min(place) OVER (PARTITION BY kind, id, number, name)
