-- uses: doc_values, built_in_rules
SELECT DISTINCT kind, id, vector, part, technology
FROM doc_values JOIN built_in_rules USING (vector, field) WHERE contains(value, needle)
