"""Column expressions: time parsing and formatting, payload codecs, row keys, CSV fields."""
