-- Raw lines with fewer than 85 comma-separated fields.
SELECT line, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields
FROM raw_ad_lines
WHERE len(string_split(line, ',')) < 85
