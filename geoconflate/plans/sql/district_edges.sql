-- uses: boundary_edges
SELECT polygon, name AS district, x1, y1, x2, y2 FROM boundary_edges WHERE admin_level = '7'
