"""The retail jobs: table specs, cleaning, the star schema, reports and checks."""
