-- uses: typed_texts
SELECT t.athlete_id, t.src_order, date_text, min(a.started_at) AS started_at
FROM typed_texts t
JOIN texts USING (athlete_id, src_order)
JOIN activities a ON a.athlete_id = t.athlete_id AND a.activity_type = t.activity_type
    AND a.moving_s = t.moving_s
    AND round_even(coalesce(a.distance_km, 0) * 1000, 0) = round_even(t.distance_km * 1000, 0)
WHERE t.started_at IS NULL AND t.moving_s > 0
GROUP BY t.athlete_id, t.src_order, date_text
HAVING count(DISTINCT a.started_at) = 1
