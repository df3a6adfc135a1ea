"""Models trained on the core tables. Each is fit on past data only and evaluated on later data."""
