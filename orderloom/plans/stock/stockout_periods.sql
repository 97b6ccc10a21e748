-- uses: stock_events
WITH moments AS (
    SELECT item_id, moment, sum(sold) AS units, sum(delivered - sold) AS change,
        arg_max(counted, movement_id) FILTER (counted IS NOT NULL) AS found
    FROM stock_events GROUP BY ALL
), eras AS (
    SELECT *, count(found) OVER item AS era, lead(moment) OVER item AS next_moment
    FROM moments WINDOW item AS (PARTITION BY item_id ORDER BY moment)
), levels AS (
    SELECT *, sum(coalesce(found, change)) OVER (PARTITION BY item_id, era ORDER BY moment) AS level
    FROM eras
), runs AS (
    SELECT *, count(*) FILTER (level > 0) OVER (PARTITION BY item_id ORDER BY moment) AS run
    FROM levels
)
SELECT item_id, min(moment) AS out_from, last(next_moment ORDER BY moment) AS back_at,
    min(level)::BIGINT AS lowest_level, sum(units)::BIGINT AS units_sold
FROM runs WHERE level <= 0 GROUP BY item_id, run
