-- uses: doc_profiles
SELECT id AS response_id, names, array_to_string(names, ',') AS technologies FROM doc_profiles WHERE kind = 'page'
