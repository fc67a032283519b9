SELECT * FROM ${minute_values} WHERE ts BETWEEN TIMESTAMP '2025-03-15' AND TIMESTAMP '2025-03-17'
