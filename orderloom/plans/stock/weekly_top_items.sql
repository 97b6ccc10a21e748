-- uses: sold_units
WITH weekly AS (
    SELECT date_trunc('week', sold_at)::DATE AS week_start,
        coalesce(category, 'unknown') AS category, item_id, count(*) AS units
    FROM sold_units LEFT JOIN products USING (item_id) GROUP BY ALL
)
SELECT w.week_start, w.category,
    row_number() OVER (shelf ORDER BY w.units DESC, w.item_id)::INT AS place, w.item_id, w.units,
    w.units / sum(w.units) OVER shelf AS share, coalesce(b.units, 0) AS previous_units
FROM weekly w LEFT JOIN weekly b ON b.item_id = w.item_id AND b.week_start = w.week_start - 7
WINDOW shelf AS (PARTITION BY w.week_start, w.category)
QUALIFY place <= 5
