"""End-to-end pipelines that run the other packages' jobs in dependency order against one warehouse."""
