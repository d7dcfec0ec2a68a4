-- uses: applying_matches
SELECT street, district, new_name, min_by(method, list_position(['exact', 'edit1', 'edit2', 'alias'], method)) AS method
FROM applying_matches GROUP BY ALL
