SELECT DISTINCT * FROM renders WHERE error IS NULL AND dom IS NOT NULL
