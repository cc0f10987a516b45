-- uses: encode_features, feature_statistics
SELECT person, feature, if("min" < "max", (value - "min") / ("max" - "min"), 0) AS value
FROM encode_features
JOIN feature_statistics USING (feature)
