SELECT * FROM events WHERE ts > '2024-01-15 00:00:00' AND ts <= '2024-01-29 12:00:00.500000'
