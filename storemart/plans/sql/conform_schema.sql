WITH /*SALES_CTES*/
SELECT * FROM conformed
