WITH /*SALES_CTES*/
SELECT * FROM customer_mart
