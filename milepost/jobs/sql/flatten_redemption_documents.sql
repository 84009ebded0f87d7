-- uses: flattened_elements
SELECT * EXCLUDE (channel) FROM flattened_elements
