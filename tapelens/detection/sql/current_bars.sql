SELECT * FROM silver_bars
