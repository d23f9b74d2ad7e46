-- uses: family_master
SELECT * FROM family_master WHERE length(family_code) = 4
