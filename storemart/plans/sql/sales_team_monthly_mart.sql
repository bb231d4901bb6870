WITH /*SALES_CTES*/
SELECT * FROM team_mart
