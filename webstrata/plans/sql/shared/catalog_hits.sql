-- uses: doc_values
SELECT kind, id, sig_id, technology, rule.vector, confidence, count(*)::INT AS n_values
FROM doc_values AS found JOIN signatures AS rule
  ON rule.vector = found.vector AND found.field = if(rule.vector = 'header', nullif(lower(rule.field), ''), '')
WHERE needle <> '' AND contains(value, lower(needle))
GROUP BY ALL
