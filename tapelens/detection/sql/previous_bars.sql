SELECT * FROM silver_bars WHERE bar_time < TIMESTAMPTZ '2025-03-13 16:55:00+00'
