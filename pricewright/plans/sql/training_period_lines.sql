-- The feature rows before the test year.
-- uses: build_features
SELECT * FROM build_features WHERE year < 2011
