WITH /*SALES_CTES*/
SELECT * FROM sales
