-- Price rejections, and the sales that no return removes.
-- uses: classify_events
SELECT line.*
FROM clean_invoice_lines AS line
SEMI JOIN classify_events AS own ON own.line_id = line.line_id AND own.event_type IN ('positive', 'price_rejection')
ANTI JOIN classify_events AS remover ON remover.paired_pos_id_to_remove = line.line_id
