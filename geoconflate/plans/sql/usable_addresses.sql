SELECT * FROM addresses WHERE street IS NOT NULL AND number IS NOT NULL AND abs(lon) <= 180 AND abs(lat) <= 90
