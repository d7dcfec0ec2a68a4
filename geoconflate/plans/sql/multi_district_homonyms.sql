-- uses: clean_addresses, homonym_streets
WITH listed AS (
    SELECT street, list_sort(list(DISTINCT district)) AS names
    FROM clean_addresses SEMI JOIN homonym_streets USING (street) GROUP BY street
)
SELECT street, array_to_string(names, ',') AS districts, len(names) AS district_count FROM listed WHERE len(names) >= 3
