SELECT mstdpcd || mstmscd AS family_code, mstedesc AS family_name, mstldesc AS family_chn_name
FROM family_source
