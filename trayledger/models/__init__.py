"""Models built from the swipe log: meal plans, forecasts, segments, serving hours and card usage."""
