"""Reports on ride demand, fleet use and spending."""
