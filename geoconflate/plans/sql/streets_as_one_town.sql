-- Each key is the entry's place in the order of town and key, so that ties fall alike.
SELECT '' AS town, row_number() OVER (ORDER BY entry.town, entry.street_key) AS street_key, alt, h,
       entry.town AS own_town, entry.street_key AS own_key
FROM published_streets entry
