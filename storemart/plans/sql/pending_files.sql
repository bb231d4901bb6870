WITH /*SALES_CTES*/
SELECT * FROM pending
