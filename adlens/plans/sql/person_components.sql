-- Smallest vertex id of each vertex's undirected component, by reachability.
WITH RECURSIVE links AS (
    SELECT src, dst FROM person_links
), edges AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), vertices AS (
    SELECT id FROM person_nodes UNION SELECT src FROM person_links UNION SELECT dst FROM person_links
), reach(id, other) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT reach.id, edges.dst FROM reach JOIN edges ON reach.other = edges.src
)
SELECT id, min(other) AS component FROM reach GROUP BY id
