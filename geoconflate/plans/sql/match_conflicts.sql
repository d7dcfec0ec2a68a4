-- uses: applying_matches
SELECT street, district, list_sort(list(DISTINCT new_name)) AS new_names,
       list_sort(list(DISTINCT old_name)) AS old_names, list_sort(list(DISTINCT method)) AS methods, address_count
FROM applying_matches GROUP BY street, district, address_count HAVING count(DISTINCT new_name) > 1
