SELECT TIMESTAMPTZ '2025-03-14 14:30:00+00' AS now
