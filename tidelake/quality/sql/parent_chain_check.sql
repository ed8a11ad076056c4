-- Walks down from the ends of the chains. Whatever is never reached leads into a cycle.
WITH RECURSIVE reached AS (
    SELECT rev_id, if(parent_id IS NULL, 'complete', 'broken') AS state, rev_id AS root_id,
           0::BIGINT AS depth
    FROM wiki_revision
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT rev_id FROM wiki_revision)
    UNION ALL
    SELECT child.rev_id, state, root_id, depth + 1
    FROM reached
    JOIN wiki_revision AS child ON child.parent_id = reached.rev_id)
SELECT rev_id, coalesce(state, 'cycle') AS state, root_id, depth
FROM wiki_revision
LEFT JOIN reached USING (rev_id)
