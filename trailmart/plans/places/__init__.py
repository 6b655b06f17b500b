"""Event and user locations: nearest places, latest positions, neighbourhoods and map grids."""
