WITH RECURSIVE moves AS MATERIALIZED (
    SELECT regexp_extract(url, '^[^?#]*') AS path, regexp_extract(next_url, '^[^?#]*') AS next_path
    FROM {{click_successors}}
), chances AS (
    SELECT 0 AS step, path, count(*) AS views, starts_with(path, '/page/cart')::DOUBLE AS chance
    FROM moves
    GROUP BY path
    UNION ALL
    -- A move that leads nowhere is joined to its own path only to learn the step; it adds nothing.
    SELECT step + 1, moves.path, count(*),
           if(starts_with(moves.path, '/page/cart'), 1, avg(if(next_path IS NULL, 0, chance)))
    FROM moves JOIN chances ON chances.path = coalesce(next_path, moves.path)
    WHERE step < 10
    GROUP BY step, moves.path
)
SELECT path, views, chance AS reach_probability FROM chances WHERE step = 10
