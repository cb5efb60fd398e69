"""Column functions: text cleaning, dates, reply parsing and prompt rendering."""
