"""The shop's data model: source feeds, cleaning rules and the star schema built from them."""
