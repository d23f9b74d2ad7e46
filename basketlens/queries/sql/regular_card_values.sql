-- The value rows of the cards that end in a digit.
-- uses: customer_value
SELECT * FROM customer_value WHERE regexp_matches(member_card, '[0-9]\z')
