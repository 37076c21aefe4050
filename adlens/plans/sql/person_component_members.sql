-- Members (id, name, age) of each person-graph component that has person rows, sorted by id.
WITH RECURSIVE edges AS (
    SELECT src, dst FROM person_links UNION SELECT dst, src FROM person_links
), vertices AS (
    SELECT id FROM person_nodes UNION SELECT src FROM person_links UNION SELECT dst FROM person_links
), reach(id, other) AS (
    SELECT id, id FROM vertices
    UNION
    SELECT reach.id, edges.dst FROM reach JOIN edges ON reach.other = edges.src
), comps AS (
    SELECT id, min(other) AS component FROM reach GROUP BY id
)
SELECT comps.component,
       list(struct_pack(id := p.id, name := p.name, age := p.age) ORDER BY p.id) AS members
FROM person_nodes p JOIN comps ON comps.id = p.id
GROUP BY comps.component
