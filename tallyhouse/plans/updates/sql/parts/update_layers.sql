raw AS (FROM export_updates),
@layers
