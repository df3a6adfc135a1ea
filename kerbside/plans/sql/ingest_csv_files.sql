SELECT * FROM (${file_runs}) WHERE file_name ILIKE '%.csv'
