WITH RECURSIVE cells AS (
    SELECT [origem_latitude, origem_longitude] AS cell, count(*) AS rides, sum(valor_corrida) AS cost
    FROM distinct_rides
    WHERE origem_latitude IS NOT NULL AND origem_longitude IS NOT NULL
    GROUP BY cell
    HAVING rides >= 3
),
touching AS (
    SELECT here.cell, there.cell AS neighbour
    FROM cells AS here
    JOIN cells AS there ON abs(here.cell[1] - there.cell[1]) <= 0.01 AND abs(here.cell[2] - there.cell[2]) <= 0.01
),
connected AS (
    SELECT cell, cell AS reached FROM cells
    UNION
    SELECT connected.cell, neighbour FROM connected JOIN touching ON touching.cell = reached
)
SELECT
    cell[1] AS latitude,
    cell[2] AS longitude,
    rides,
    hotspot[1] AS hotspot_latitude,
    hotspot[2] AS hotspot_longitude,
    count(*) OVER together AS hotspot_cells,
    (sum(rides) OVER together)::BIGINT AS hotspot_rides,
    ifnull(sum(cost) OVER together, 0)::DECIMAL(26, 2) AS hotspot_cost
FROM cells
JOIN (SELECT cell, min(reached) AS hotspot FROM connected GROUP BY cell) USING (cell)
WINDOW together AS (PARTITION BY hotspot)
