"""Questions asked of the stored measurements: wide hourly rows, heat, forecasts and their quality."""
