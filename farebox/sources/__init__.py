"""Reading landed tables (listing, trips, polygons, weather, lookup) and writing published ones."""
