"""The eight models that transform raw leads and conversions into marts."""
