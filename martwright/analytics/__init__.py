"""Business reports, estimates and predictions on top of the star schema."""
