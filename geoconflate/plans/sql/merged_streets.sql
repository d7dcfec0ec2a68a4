-- uses: conflate_addresses
WITH houses AS (
    SELECT *, count(*) OVER (PARTITION BY street, district, number) AS sources
    FROM (SELECT DISTINCT street, district, number, source_street FROM conflate_addresses)
)
SELECT street, district, count(DISTINCT source_street) AS source_count, count(DISTINCT number) AS number_count,
       count(DISTINCT number) FILTER (sources > 1) AS clashing_numbers
FROM houses GROUP BY ALL HAVING source_count > 1
