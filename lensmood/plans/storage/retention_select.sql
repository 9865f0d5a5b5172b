SELECT * FROM latest_listed WHERE modified_at < TIMESTAMP '2025-03-24'
