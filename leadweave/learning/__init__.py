"""ML scores, segments and forecasts built on the data models. They are advisory and modify no marts."""
