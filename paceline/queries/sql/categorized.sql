-- Every row of the log with its built-in category.
-- uses: log
SELECT *,
    CASE
        WHEN regexp_matches(lower(activity_type), 'train|padel|tennis|squash|work|fit')
            OR contains(lower(activity_name), 'train') THEN 'Padel'
        WHEN regexp_matches(lower(activity_type),
                'fiets|rit|mtb|mountainbike|ride|cycle|gravel|velomobiel|e-bike')
            OR regexp_matches(lower(activity_name), 'fiets|rit|mtb|mountainbike')
            THEN 'Mountainbike'
        WHEN regexp_matches(lower(activity_type), 'wandel|hike|walk') THEN 'Wandelen'
        ELSE 'Overig'
    END AS category
FROM log
