WITH /*SALES_CTES*/
SELECT file_path, missing, len(missing) > 0 AS rejected FROM verdicts WHERE route = 'csv'
