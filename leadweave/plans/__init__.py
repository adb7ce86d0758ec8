"""End-to-end pipelines, from raw input through all models and checks to published marts."""
