-- uses: prepare_renames, match_cascade
SELECT *, (
    SELECT min(list_position(['exact', 'edit1', 'edit2', 'alias'], method)) FROM match_cascade m
    WHERE m.old_name = r.old_name AND m.new_name = r.name AND (m.district IS NULL OR m.district = r.district)
) AS pass_no
FROM (SELECT DISTINCT * FROM prepare_renames) r
