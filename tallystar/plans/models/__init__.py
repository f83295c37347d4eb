"""Machine learning jobs built on the star schema: pay models, roles, segments, peers and recommendations."""
