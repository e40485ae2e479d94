"""Pipeline from landed files to the validated fact table: load, stage, consolidate, validate and export."""
