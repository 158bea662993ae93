-- The pages of the landed fetches, in the layout of listing_pages. Each fetch has a row.
WITH entries AS (
    SELECT fetch_id, athlete_id, unnest(page_list) AS page, generate_subscripts(page_list, 1) AS n
    FROM landed_fetches
)
SELECT fetch_id, athlete_id, page.page_no, page.http_status, page.body
FROM entries
WHERE page.page_no > 0
QUALIFY row_number() OVER (PARTITION BY fetch_id, page.page_no ORDER BY n DESC) = 1
UNION
SELECT fetch_id, athlete_id, 0, NULL, NULL FROM landed_fetches
