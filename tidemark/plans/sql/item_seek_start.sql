-- First item strictly after 2025-03-01 and the cursor just before it.
SELECT min(id) AS first_id, min(id) - 1 AS new_cursor FROM news_items WHERE time > 1740787200
