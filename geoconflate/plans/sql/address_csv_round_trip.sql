SELECT lon, lat, number, street, unit, city, district, region, postcode, id, hash FROM addresses
