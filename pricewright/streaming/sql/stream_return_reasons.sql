-- The verdict on every return once all lines have arrived.
-- uses: return_reasons
SELECT line_id, reason.pos_id, delta_hours, return_ratio, return_reason
FROM return_reasons AS reason LEFT JOIN match_returns ON neg_id = line_id
