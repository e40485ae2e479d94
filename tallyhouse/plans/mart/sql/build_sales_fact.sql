WITH @export_layers
FROM fact
