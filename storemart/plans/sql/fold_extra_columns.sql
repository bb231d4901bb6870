WITH /*SALES_CTES*/
SELECT file_path, line_no, additional_column FROM raw
