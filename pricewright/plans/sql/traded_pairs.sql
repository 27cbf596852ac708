-- The pairs that have a feature row, postage aside.
-- uses: build_features
SELECT DISTINCT customer_id, stockcode, NULL::DOUBLE AS offer FROM build_features WHERE stockcode <> 'DOT'
