WITH RECURSIVE links AS (SELECT DISTINCT parent, code FROM unit_sightings WHERE parent <> code),
chains (ancestor, descendant, distance) USING KEY (ancestor, descendant) AS (
    SELECT parent, code, 1 FROM links
    UNION ALL
    SELECT ancestor, code, distance + 1
    FROM chains AS chain
    JOIN links ON parent = descendant
    WHERE code <> ancestor AND NOT EXISTS (
        FROM recurring.chains AS known WHERE known.ancestor = chain.ancestor AND known.descendant = code
    )
)
SELECT *, (descendant, ancestor) IN (SELECT (ancestor, descendant) FROM chains) AS in_cycle
FROM chains
