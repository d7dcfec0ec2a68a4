SELECT city, street, count(*) AS address_count FROM addresses WHERE city IS NOT NULL AND street != '' GROUP BY ALL
