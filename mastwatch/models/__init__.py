"""Models fitted to historical data to predict site behaviour and prioritize fixes."""
