SELECT town, street_key, house.key AS number, house.value[1] AS lat, house.value[2] AS lon
FROM (SELECT town, street_key, unnest(map_entries(h)) AS house FROM published_streets WHERE alt IS NOT NULL)
