WITH /*SALES_CTES*/
SELECT * FROM enriched
