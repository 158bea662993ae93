-- uses: categorized
SELECT a.athlete_id, a.src_order, a.category, r.rule_id,
    coalesce(r.category, 'Overig') AS new_category,
    coalesce(r.category, 'Overig') <> a.category AS changed
FROM categorized a
LEFT JOIN category_rules r ON r.keyword <> '' AND contains(
    lower(CASE r.match_on WHEN 'type' THEN a.activity_type WHEN 'name' THEN a.activity_name END),
    lower(r.keyword))
QUALIFY row_number() OVER (PARTITION BY athlete_id, src_order ORDER BY rule_order, rule_id) = 1
