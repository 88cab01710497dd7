SELECT * FROM investigation_reports WHERE investigated_at::DATE = '2025-03-13'
