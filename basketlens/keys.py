"""Composite keys shared across tables."""

# Labels are assigned per shopper, defined as a (card, store) pair.
SHOPPER_KEY = ("member_card", "store_code")
# A store can appear under multiple cities, and grades are computed within a city.
CITY_SHOPPER_KEY = ("member_card", "city_code", "store_code")
CITY_ITEM_KEY = ("city_code", "item_id")
