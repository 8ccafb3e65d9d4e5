"""End-to-end jobs over the listing, artist, review and regression tables.

Each job takes a session and the folder holding the tables and returns a DataFrame.
"""
