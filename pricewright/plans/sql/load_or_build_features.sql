-- The feature table, as a second run finds it.
-- uses: build_features
SELECT *, true AS reused FROM build_features
