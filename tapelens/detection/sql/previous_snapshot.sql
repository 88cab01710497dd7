SELECT TIMESTAMPTZ '2025-03-13 16:55:00+00' AS now
