-- The fewest implications from each technology to each that it leads to.
WITH RECURSIVE paths(technology, implies, depth) AS (
    SELECT technology, implies, 1 FROM implications
    UNION
    SELECT paths.technology, step.implies, depth + 1
    FROM paths JOIN implications AS step ON step.technology = paths.implies
    WHERE depth < (SELECT count(*) FROM implications)
)
SELECT technology, implies, min(depth) AS depth FROM paths WHERE technology <> implies GROUP BY ALL
