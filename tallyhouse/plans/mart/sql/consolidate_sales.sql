WITH @export_layers
FROM consolidated
