WITH /*SALES_CTES*/
SELECT file_path, header FROM catalog WHERE route = 'csv'
