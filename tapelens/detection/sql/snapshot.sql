SELECT TIMESTAMPTZ '2025-03-13 17:00:00+00' AS now
