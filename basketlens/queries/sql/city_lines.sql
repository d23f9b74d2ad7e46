-- uses: window_lines
SELECT * FROM window_lines WHERE city_code IS NOT NULL
