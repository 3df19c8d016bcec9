"""Ready-made jobs of (spark, tables_dir), with reference SQL beside them."""
