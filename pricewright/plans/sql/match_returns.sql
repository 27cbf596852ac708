-- The latest candidate of each return; ties go to the closest quantity, then to the lowest id.
-- uses: return_candidates
SELECT DISTINCT ON (neg_id) neg_id, pos_id, delta_hours, returned_quantity / sold_quantity AS return_ratio
FROM return_candidates
ORDER BY neg_id, delta_hours, qty_diff, pos_id
