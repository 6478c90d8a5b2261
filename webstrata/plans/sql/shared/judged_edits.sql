WITH parsed AS (
    -- The parser here allows trailing commas and non-finite numbers, which strict JSON does not.
    SELECT DISTINCT edit_id, edited_at,
           CASE WHEN json_valid(line)
               AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                THEN line::JSON END AS doc
    FROM signature_edits
), decoded AS (
    SELECT *,
           if(json_type(doc, 'op') = 'VARCHAR', doc ->> 'op', '') AS op,
           if(json_type(doc, 'sig_id') = 'VARCHAR', doc ->> 'sig_id', '') AS sig_id,
           if(json_type(doc, 'technology') = 'VARCHAR', doc ->> 'technology', '') AS technology,
           if(json_type(doc, 'vector') = 'VARCHAR', doc ->> 'vector', '') AS vector,
           if(json_type(doc, 'field') = 'VARCHAR', doc ->> 'field', '') AS field,
           if(json_type(doc, 'needle') = 'VARCHAR', doc ->> 'needle', '') AS needle,
           try_cast(coalesce(doc ->> 'confidence', '100') AS INT) AS confidence
    FROM parsed
)
SELECT *, CASE
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
    WHEN op NOT IN ('put', 'delete') THEN 'bad_op'
    WHEN sig_id = '' THEN 'bad_id'
    WHEN op = 'delete' THEN 'ok'
    WHEN technology = '' THEN 'bad_technology'
    WHEN vector NOT IN ('header', 'link', 'div', 'script', 'generator') THEN 'bad_vector'
    WHEN json_type(doc, 'field') NOT IN ('VARCHAR', 'NULL') OR (vector = 'header' AND field = '') THEN 'bad_field'
    WHEN needle = '' THEN 'bad_needle'
    WHEN json_type(doc, 'confidence') NOT IN ('UBIGINT', 'BIGINT', 'NULL') OR coalesce(confidence, -1) NOT BETWEEN 0
        AND 100
    THEN 'bad_confidence'
    ELSE 'ok' END AS verdict
FROM decoded
