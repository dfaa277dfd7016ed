"""DataFrame-to-DataFrame operators: funnels, tags, profiles, geo and POI work."""
