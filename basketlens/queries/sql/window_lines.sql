-- uses: valid_lines
SELECT * FROM valid_lines WHERE trxn_date >= DATE '$window_start' AND trxn_date < DATE '$window_end'
